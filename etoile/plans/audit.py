"""Data-quality jobs: the quarantine, orphan and duplicate finders, the star audit,
delivery lateness, change histories and re-delivered lots.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from etoile.functions.cleaning import parse_date
from etoile.model import CLIENTS, PRODUITS, TABLES, VENTES
from etoile.operators import quality
from etoile.operators.upsert import latest_per_key
from etoile.plans.load import Star, replay_accepted
from etoile.session import stored
from etoile.sources.sinks import read_lots_csv
from etoile.sources.warehouse import Warehouse

# -- what the loads wrote ---------------------------------------------------------


def _audit(wh: Warehouse, kind: str, table: str, schema: StructType) -> DataFrame:
    """A table's audit rows of kind ``rejected`` or ``processed``, from the run that holds each lot."""
    lots = wh.lots(table).select("attempt", "lot_id")
    paths = [wh.audit_path(kind, table, a) for a in wh.attempts(table)]
    base = wh.path("_audit", kind, table)
    full = StructType([*schema.fields, StructField("attempt", StringType())])
    df = read_lots_csv(wh.spark, paths, full, base_path=base)
    return df.join(lots, ["attempt", "lot_id"], "left_semi")


def rejected_lines(wh: Warehouse, table: str, with_extras: tuple[str, ...] = ()) -> DataFrame:
    """Every rejected raw row of a table's committed loads, verbatim, with lot and reason."""
    spec = TABLES[table]
    cols = [*spec.raw_columns, *with_extras]
    schema = StructType([StructField(c, StringType()) for c in [*cols, "reject_reason", "lot_id"]])
    return _audit(wh, "rejected", table, schema).select(*cols, "lot_id", "reject_reason")


def sales_rejects(wh: Warehouse) -> DataFrame:
    """The sales quarantine: raw values as delivered, lot and first failing reason."""
    return rejected_lines(wh, VENTES.name, VENTES.audit_columns)


def accepted_sales_lines(wh: Warehouse) -> DataFrame:
    """The processed audit of the sales load: accepted clean lines of every loaded lot."""
    fields = [*VENTES.schema.fields, StructField("commentaire", StringType()),
              StructField("lot_id", StringType())]
    df = _audit(wh, "processed", VENTES.name, StructType(fields))
    return df.select("lot_id", *VENTES.columns, "commentaire")


def reject_reason_summary(wh: Warehouse) -> DataFrame:
    """Rejected rows per table, lot and reason, for the data-quality dashboard."""
    parts = []
    for name, spec in TABLES.items():
        extras = spec.audit_columns if name == VENTES.name else ()
        parts.append(rejected_lines(wh, name, extras)
                     .select(F.lit(name).alias("table_name"), "lot_id", "reject_reason"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table_name", "lot_id", "reject_reason").agg(F.count(F.lit(1)).alias("lignes"))


# -- sales lines against the stored dimensions ------------------------------------

def _dims(star: Star) -> dict[str, DataFrame]:
    return {"temps": star.temps, "produits": star.produits, "clients": star.clients,
            "localisation": star.localisation}


def orphan_sales(raw_ventes: DataFrame, star: Star) -> DataFrame:
    """Clean sales lines lacking at least one dimension row, every missing reference flagged."""
    df = quality.clean(VENTES, raw_ventes)
    df = df.filter(~F.greatest(*[F.col(c).isNull() for c in VENTES.required]))
    df = quality.with_reference_flags(df, VENTES, _dims(star))
    flags = {"date_id": "sans_date", "produit_id": "sans_produit",
             "client_id": "sans_client", "magasin_id": "sans_magasin"}
    out = df.select("lot_id", *VENTES.key, *[(~F.col(f"_has_{c}")).alias(n) for c, n in flags.items()])
    return out.filter(F.greatest(*[F.col(n) for n in flags.values()]))


def duplicate_sale_keys(raw_ventes: DataFrame, star: Star) -> DataFrame:
    """Sale keys repeated within one lot among its clean, referenced lines."""
    lines = quality.clean(VENTES, raw_ventes)
    lines = lines.filter(~F.greatest(*[F.col(c).isNull() for c in VENTES.required]))
    # Whether the codes are known depends on the key alone, so only repeated keys are looked up.
    repeated = (lines.groupBy("lot_id", *VENTES.key)
                .agg(F.count(F.lit(1)).alias("occurrences"),
                     ((F.min("quantite") == F.max("quantite")) & (F.min("montant") == F.max("montant"))).alias("identiques"))
                .filter(F.col("occurrences") >= 2))
    known = quality.with_reference_flags(stored(repeated, "repeated-keys"), VENTES, _dims(star))
    return (known.filter(F.least(*[F.col(f"_has_{fk.column}") for fk in VENTES.foreign_keys]))
            .select("lot_id", *VENTES.key, "occurrences", "identiques"))


# -- the stored star ---------------------------------------------------------------

def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, 1))


def _not_null_breaches(df: DataFrame, required: tuple[str, ...]) -> Column:
    return _count_if(F.greatest(*[F.col(c).isNull() for c in required]))


def _pk_breaches(df: DataFrame, key: tuple[str, ...]) -> DataFrame:
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
            .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")))


def star_integrity_audit(star: Star) -> DataFrame:
    """Breaches of primary keys, foreign keys, NOT NULL and range rules in the stored star.

    One aggregate per table for its row rules, one per table for its key, and
    one anti-join per foreign key: a correct load gives zero everywhere.
    """
    rows: list[DataFrame] = []

    def rule_counts(table: str, df: DataFrame, rules: Mapping[str, Column]) -> None:
        agg = df.agg(*[c.cast("long").alias(n) for n, c in rules.items()])
        long = agg.unpivot([], list(rules), "rule", "violations")
        rows.append(long.select(F.lit(table).alias("table_name"), "rule", "violations"))

    for name, spec in TABLES.items():
        df = getattr(star, name)
        rows.append(_pk_breaches(df, spec.key).select(
            F.lit(name).alias("table_name"), F.lit("pk_unique").alias("rule"), "violations"))
        required = tuple(c for c in spec.columns if not (name == "clients" and c == "ville"))
        rules = {"not_null": _not_null_breaches(df, required)}
        if name == "ventes":
            rules |= {"check_quantite": _count_if(F.col("quantite") <= 0),
                      "check_montant": _count_if(F.col("montant") < 0)}
        if name == "clients":
            rules |= {"check_age": _count_if(F.col("age") < 0)}
        if name == "temps":
            rules |= {"check_jour": _count_if(~F.col("jour").between(1, 31)),
                      "check_semaine": _count_if(~F.col("semaine").between(1, 53))}
        rule_counts(name, df, rules)
    for rule, col, dim in (("fk_date", "date_id", star.temps), ("fk_produit", "produit_id", star.produits),
                           ("fk_client", "client_id", star.clients),
                           ("fk_magasin", "magasin_id", star.localisation)):
        orphans = star.ventes.select(col).join(dim.select(col), col, "left_anti")
        rows.append(orphans.agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit("ventes").alias("table_name"), F.lit(rule).alias("rule"), "violations"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


# -- deliveries ---------------------------------------------------------------------

def late_sales_by_lot(raw_ventes: DataFrame) -> DataFrame:
    """Per sales lot: lines with a readable date, how many came late (over a day) and the worst delay."""
    df = raw_ventes.select("lot_id", F.to_date("recu_a").alias("lot_date"),
                           parse_date(F.col("date_id")).alias("d"))
    df = df.filter(F.col("d").isNotNull()).withColumn("retard", F.date_diff("lot_date", "d"))
    return df.groupBy("lot_id").agg(
        F.max("lot_date").alias("lot_date"),
        F.count(F.lit(1)).alias("lignes"),
        _count_if(F.col("retard") > 1).alias("en_retard"),
        F.max("retard").cast("int").alias("max_retard"))


def duplicate_lot_deliveries(raw_ventes: DataFrame) -> DataFrame:
    """Lots delivered again: later lots whose lines are exactly those of an earlier lot.

    A lot's content is the multiset of its lines.  Lots are first grouped by an
    order-free fingerprint (line count and sum of line hashes), each lot is
    paired with the earliest lot of its group, and each pair is then confirmed
    line by line, so hash collisions cannot produce a false match.
    """
    content = [c for c in raw_ventes.columns if c not in ("lot_id", "recu_a")]
    lines = raw_ventes.select("lot_id", *content)
    # Null-aware line hash: the column list is hashed with a null marker per column.
    line_hash = F.xxhash64(*[F.coalesce(F.col(c), F.lit("\u0000null")) for c in content],
                           *[F.col(c).isNull() for c in content])
    fp = lines.groupBy("lot_id").agg(
        F.count(F.lit(1)).alias("lignes"),
        F.sum(line_hash.cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(*[F.coalesce(F.col(c), F.lit("\u0000null")) for c in content])
              .cast("decimal(38,0)")).alias("h2"))
    w = Window.partitionBy("lignes", "h1", "h2")
    cand = (fp.withColumn("lot_original", F.min("lot_id").over(w))
              .filter(F.col("lot_id") != F.col("lot_original"))
              .select("lot_id", "lot_original", "lignes"))
    # Confirm: every distinct line of the lot, with its multiplicity, is in the original.
    counted = lines.groupBy("lot_id", *content).agg(F.count(F.lit(1)).alias("n"))
    mine = counted.join(cand.select("lot_id", "lot_original"), "lot_id")
    theirs = counted.withColumnRenamed("lot_id", "lot_original").withColumnRenamed("n", "n_orig")
    cond = [mine["lot_original"] == theirs["lot_original"], mine["n"] == theirs["n_orig"]]
    cond += [mine[c].eqNullSafe(theirs[c]) for c in content]
    matched = (mine.join(theirs, cond, "left")
                   .groupBy(mine["lot_id"])
                   .agg(F.count(F.lit(1)).alias("distinct_lines"),
                        F.count(theirs["n_orig"]).alias("matched")))
    ok = matched.filter(F.col("distinct_lines") == F.col("matched")).select("lot_id")
    return cand.join(ok, "lot_id", "left_semi")


# -- histories of the dimensions -----------------------------------------------------

def product_price_changes(spark: SparkSession, raw_produits: DataFrame) -> DataFrame:
    """Every loaded product lot that changed the stored price of an already stored code."""
    acc = replay_accepted(spark, PRODUITS, raw_produits)
    w = Window.partitionBy("produit_id").orderBy("lot_id")
    prev = F.lag("prix_ht").over(w)
    df = acc.select("produit_id", "lot_id", prev.alias("ancien_prix"), F.col("prix_ht").alias("nouveau_prix"))
    df = df.filter(F.col("ancien_prix").isNotNull() & (F.col("ancien_prix") != F.col("nouveau_prix")))
    variation = F.when(F.col("ancien_prix") != 0,
                       (F.col("nouveau_prix") - F.col("ancien_prix")).cast("double")
                       / F.col("ancien_prix").cast("double"))
    return df.withColumn("variation", variation)


def customer_change_log(spark: SparkSession, raw_clients: DataFrame) -> DataFrame:
    """Every loaded customer lot that altered a stored customer, with values before and after."""
    acc = replay_accepted(spark, CLIENTS, raw_clients)
    w = Window.partitionBy("client_id").orderBy("lot_id")
    attrs = {"nom": "nom", "ville": "ville", "categorie_client": "categorie", "age": "age"}
    cols = [F.lag(F.lit(1)).over(w).alias("_known")]
    for src, dst in attrs.items():
        cols += [F.lag(src).over(w).alias(f"{dst}_avant"), F.col(src).alias(f"{dst}_apres")]
    df = acc.select("client_id", "lot_id", *cols)
    changed = F.greatest(*[~F.col(f"{d}_avant").eqNullSafe(F.col(f"{d}_apres")) for d in attrs.values()])
    return (df.filter(F.col("_known").isNotNull() & changed)
            .select("client_id", "lot_id", "nom_avant", "nom_apres", "ville_avant", "ville_apres",
                    "categorie_avant", "categorie_apres", "age_avant", "age_apres"))


def products_as_of(spark: SparkSession, raw_produits: DataFrame, stamp: str) -> DataFrame:
    """The product dimension as it stood after the lots up to ``stamp`` were loaded."""
    acc = replay_accepted(spark, PRODUITS, raw_produits, up_to_lot=stamp)
    return latest_per_key(acc, PRODUITS.key, "lot_id").select(*PRODUITS.columns)
