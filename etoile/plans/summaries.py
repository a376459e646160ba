"""Stored daily summaries of each store, merged on request to answer for any period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etoile.model import VENTES
from etoile.operators.baskets import baskets
from etoile.plans.load import PARTITION
from etoile.sources.warehouse import Warehouse

SUMMARIES = "resume_jour_magasin"
SCHEMA = "magasin_id string, date_id date, paniers bigint, clients binary, valeurs binary, empreinte decimal(38,0), source string"
#: Size of the sketches: standard error of 1.2% for distinct customers, 0.8% for ranks of basket values.
CLIENTS_LG_K, VALUES_K = 13, 400
DAY = ["magasin_id", "date_id"]


def refresh_summaries(wh: Warehouse) -> int:
    """Bring the stored summaries level with the sales; returns how many days of stores were summarised anew.

    Months whose sales were not rewritten since are not read.  In the others, a day is summarised
    again only if the fingerprint of its sales changed.
    """
    fact, kept = wh.state(VENTES.name), wh.state(SUMMARIES)
    if kept.source_seq == fact.seq or not fact.seq:
        return 0
    old = wh.read(SUMMARIES, SCHEMA, state=kept)
    sources = {r["source"] for r in old.select("source").distinct().collect()}  # one folder for each month
    changed = sorted(month for month, path in fact.parts.items() if path not in sources)
    parts = {month: path for month, path in kept.parts.items() if month in fact.parts and month not in changed}
    attempt, renewed = wh.new_attempt(), 0
    if changed:
        sales = wh.read(VENTES.name, VENTES.schema, parts=changed, state=fact)
        prints = sales.groupBy(DAY).agg(F.sum(F.xxhash64(*VENTES.columns).cast("decimal(38,0)")).cast("decimal(38,0)").alias("empreinte"))
        before = wh.read(SUMMARIES, SCHEMA, parts=changed, state=kept).drop("source")
        same = before.join(prints, [*DAY, "empreinte"], "left_semi")
        days = baskets(sales.join(same, DAY, "left_anti")).groupBy(DAY).agg(
            F.count("*").alias("paniers"), F.hll_sketch_agg("client_id", CLIENTS_LG_K).alias("clients"),
            F.kll_sketch_agg_double(F.col("valeur").cast("double"), VALUES_K).alias("valeurs")).join(prints, DAY)
        month = F.date_format("date_id", "yyyy-MM")
        source = F.element_at(F.create_map(*[F.lit(x) for m in changed for x in (m, fact.parts[m])]), month)
        renewed_days = days.select(*before.columns, F.lit(True).alias("nouveau"))
        written = wh.write_data(SUMMARIES, attempt, same.withColumn("nouveau", F.lit(False)).unionByName(renewed_days)
                                .withColumn("source", source).withColumn(PARTITION, month), PARTITION, changed)
        renewed = wh.spark.read.parquet(*written.values()).where("nouveau").count()
        parts.update(written)
    wh.commit(SUMMARIES, attempt, kept.seq + 1, parts, source_seq=fact.seq)
    return renewed


def last_periods(wh: Warehouse, lengths: tuple[int, ...] = (7, 30, 90, 365)) -> list[tuple[date, date]]:
    """The periods of these numbers of days that end with the last day of sales; none without sales."""
    row = wh.read(SUMMARIES, SCHEMA).select(
        F.transform(F.array(*map(F.lit, lengths)), lambda n: F.date_sub(F.max("date_id"), n - 1)).alias("debuts"), F.max("date_id").alias("fin")).first()
    return [(first, row["fin"]) for first in row["debuts"]] if row["fin"] else []


def store_period_summary(wh: Warehouse, periods: list[tuple[date, date]] | None = None) -> DataFrame:
    """Baskets, customers and typical basket values per store and period, from the stored summaries alone.

    ``periods`` lists first and last days, both included, and may overlap; by default the 7, 30, 90
    and 365 days up to the last sale.  Returns debut, fin, magasin_id, paniers (exact),
    clients_estimes (each customer once per period), and the estimated mediane and p90 of
    basket values.  Stores without sales in a period have no row for it.
    """
    periods = last_periods(wh) if periods is None else periods
    days = wh.read(SUMMARIES, SCHEMA)
    spans = F.array(*[F.struct(F.lit(a).alias("debut"), F.lit(b).alias("fin")) for a, b in sorted(set(periods))])
    if not periods:
        spans = F.array().cast("array<struct<debut: date, fin: date>>")
    held = days.withColumn("periode", F.explode(F.filter(spans, lambda p: F.col("date_id").between(p["debut"], p["fin"]))))
    merged = held.groupBy("periode", "magasin_id").agg(
        F.sum("paniers").alias("paniers"), F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("clients_estimes"),
        F.kll_merge_agg_double("valeurs").alias("valeurs"))
    return merged.select("periode.debut", "periode.fin", "magasin_id", "paniers", "clients_estimes",
                         F.kll_sketch_get_quantile_double("valeurs", F.lit(0.5)).alias("mediane"),
                         F.kll_sketch_get_quantile_double("valeurs", F.lit(0.9)).alias("p90"))
