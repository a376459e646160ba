"""The retail star schema: one specification per stored table.

A specification says everything the generic load needs: which raw feed it
reads, how each raw text column is cleaned and typed, which columns are
required, the always-reject rules (domain, foreign keys), the violation rules
that follow ``on_violation`` (length limits and range checks), the key used
for upserts and duplicate detection, and how the stored table is partitioned.

Rules are written against the cleaned columns.  A rule whose condition is NULL
is not broken, as with a SQL CHECK constraint.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from etoile.functions.cleaning import (
    clean_text,
    month_number,
    normalize_category,
    parse_date,
    parse_decimal,
    round_to_int,
    truncate_to_int,
)

# Canonical customer categories, keyed by their upper-cased spelling.
CUSTOMER_CATEGORIES = {"VIP": "VIP", "PARTICULIER": "Particulier", "ENTREPRISE": "Entreprise"}


@dataclass(frozen=True)
class Rule:
    """A named condition on cleaned columns; the row breaks it when ``broken`` is true."""

    reason: str
    broken: Callable[[], Column]


@dataclass(frozen=True)
class ForeignKey:
    column: str
    table: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    feed: str
    schema: StructType
    key: tuple[str, ...]
    raw_columns: tuple[str, ...]
    cleaners: Mapping[str, Callable[[Column], Column]]
    required: tuple[str, ...]
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    domain: tuple[Rule, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    limits: tuple[Rule, ...] = ()
    checks: tuple[Rule, ...] = ()
    audit_columns: tuple[str, ...] = ()
    partition: Callable[[], Column] | None = None
    partition_columns: tuple[str, ...] = ()  # what ``partition`` is computed from

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _longer_than(col: str, n: int) -> Rule:
    return Rule(f"limit:{col}", lambda: F.char_length(F.col(col)) > n)


def _outside(col: str, lo: int, hi: int) -> Rule:
    return Rule(f"check:{col}", lambda: ~F.col(col).between(lo, hi))


PRODUITS = TableSpec(
    name="produits",
    feed="dim_produits",
    schema=StructType([
        StructField("produit_id", StringType()),
        StructField("designation", StringType()),
        StructField("categorie", StringType()),
        StructField("prix_ht", DecimalType(18, 4)),
        StructField("fournisseur", StringType()),
    ]),
    key=("produit_id",),
    raw_columns=("produit_id", "designation", "categorie", "prix_ht", "fournisseur"),
    cleaners={
        "produit_id": clean_text,
        "designation": clean_text,
        "categorie": clean_text,
        "prix_ht": lambda c: parse_decimal(c, 18, 4),
        "fournisseur": clean_text,
    },
    required=("produit_id", "designation", "categorie", "prix_ht", "fournisseur"),
    limits=(
        _longer_than("produit_id", 50),
        _longer_than("designation", 255),
        _longer_than("categorie", 100),
        _longer_than("fournisseur", 255),
    ),
)

CLIENTS = TableSpec(
    name="clients",
    feed="dim_clients",
    schema=StructType([
        StructField("client_id", IntegerType()),
        StructField("nom", StringType()),
        StructField("age", IntegerType()),
        StructField("ville", StringType()),
        StructField("categorie_client", StringType()),
    ]),
    key=("client_id",),
    raw_columns=("client_id", "nom", "age", "ville", "categorie_client"),
    cleaners={
        "client_id": truncate_to_int,
        "nom": clean_text,
        "age": truncate_to_int,
        "ville": clean_text,
        "categorie_client": lambda c: normalize_category(c, CUSTOMER_CATEGORIES),
    },
    required=("client_id", "nom", "age", "categorie_client"),
    domain=(Rule("domain:categorie_client",
                 lambda: ~F.col("categorie_client").isin(*CUSTOMER_CATEGORIES.values())),),
    limits=(_longer_than("nom", 255), _longer_than("ville", 100)),
    checks=(Rule("check:age", lambda: F.col("age") < 0),),
)

LOCALISATION = TableSpec(
    name="localisation",
    feed="dim_magasin",
    schema=StructType([
        StructField("magasin_id", StringType()),
        StructField("ville", StringType()),
        StructField("region", StringType()),
        StructField("surface_m2", IntegerType()),
    ]),
    key=("magasin_id",),
    raw_columns=("magasin_id", "ville", "region", "surface_m2"),
    cleaners={
        "magasin_id": clean_text,
        "ville": clean_text,
        "region": clean_text,
        "surface_m2": round_to_int,
    },
    required=("magasin_id", "ville", "region", "surface_m2"),
    limits=(_longer_than("magasin_id", 10), _longer_than("ville", 100), _longer_than("region", 100)),
)

TEMPS = TableSpec(
    name="temps",
    feed="dim_temps",
    schema=StructType([
        StructField("date_id", DateType()),
        StructField("jour", IntegerType()),
        StructField("semaine", IntegerType()),
        StructField("mois", StringType()),
        StructField("annee", IntegerType()),
        StructField("mois_num", IntegerType()),
    ]),
    key=("date_id",),
    raw_columns=("date_id", "jour", "semaine", "mois", "annee"),
    cleaners={
        "date_id": parse_date,
        "jour": truncate_to_int,
        "semaine": truncate_to_int,
        "mois": clean_text,
        "annee": truncate_to_int,
    },
    derived={"mois_num": lambda: month_number("date_id")},
    required=("date_id", "jour", "semaine", "mois", "annee", "mois_num"),
    limits=(_longer_than("mois", 20),),
    checks=(_outside("jour", 1, 31), _outside("semaine", 1, 53)),
)

VENTES = TableSpec(
    name="ventes",
    feed="ventes",
    schema=StructType([
        StructField("date_id", DateType()),
        StructField("produit_id", StringType()),
        StructField("client_id", IntegerType()),
        StructField("magasin_id", StringType()),
        StructField("quantite", IntegerType()),
        StructField("montant", DecimalType(12, 2)),
    ]),
    key=("date_id", "produit_id", "client_id", "magasin_id"),
    raw_columns=("date_id", "produit_id", "client_id", "magasin_id", "quantite", "montant"),
    cleaners={
        "date_id": parse_date,
        "produit_id": clean_text,
        "client_id": truncate_to_int,
        "magasin_id": clean_text,
        "quantite": round_to_int,
        # Parsed wide so that an amount too large for the table is a limit breach, not a NULL.
        "montant": lambda c: parse_decimal(c, 38, 2),
    },
    required=("date_id", "produit_id", "client_id", "magasin_id", "quantite", "montant"),
    foreign_keys=(
        ForeignKey("date_id", "temps"),
        ForeignKey("produit_id", "produits"),
        ForeignKey("client_id", "clients"),
        ForeignKey("magasin_id", "localisation"),
    ),
    limits=(
        _longer_than("magasin_id", 10),
        Rule("limit:montant", lambda: F.abs(F.col("montant")) >= F.lit(10**10)),
    ),
    checks=(
        Rule("check:quantite", lambda: F.col("quantite") <= 0),
        Rule("check:montant", lambda: F.col("montant") < 0),
    ),
    audit_columns=("commentaire",),
    # The key holds the sale date, so a sale never changes month: an incremental
    # load rewrites only the months its lots touch.
    partition=lambda: F.date_format(F.col("date_id"), "yyyy-MM"),
    partition_columns=("date_id",),
)

DIMENSIONS = (TEMPS, LOCALISATION, PRODUITS, CLIENTS)
TABLES = {t.name: t for t in (*DIMENSIONS, VENTES)}
FEEDS = {t.feed: t for t in TABLES.values()}
