"""Small raw feeds built inside the tests; every value is made up for the tests."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etoile.plans.load import Star

COLUMNS = {
    "dim_produits": ["produit_id", "designation", "categorie", "prix_ht", "fournisseur"],
    "dim_clients": ["client_id", "nom", "age", "ville", "categorie_client"],
    "dim_magasin": ["magasin_id", "ville", "region", "surface_m2"],
    "dim_temps": ["date_id", "jour", "semaine", "mois", "annee"],
    "ventes": ["date_id", "produit_id", "client_id", "magasin_id", "quantite", "montant", "commentaire"],
}

# The golden star: four products (two share a name), four customers on the age-band
# edges, two stores, four dates (1 January 2022 is ISO week 52) and five sales.
GOLDEN = {
    "dim_produits": [
        ("1", "tea", "Boisson", "2.50", "Acme"),
        ("2", "tea", "Boisson", "4.00", "Birch"),
        ("3", "soap", "Hygiene", "3.00", "Acme"),
        ("4", "lamp", "Maison", "20.00", "Cole"),
    ],
    "dim_clients": [
        ("1", "Ada", "24", "Alpha", "VIP"),
        ("2", "Bo", "25", "Alpha", "Particulier"),
        ("3", "Cy", "40", "Beta", "Particulier"),
        ("4", "Di", "41", "Beta", "Entreprise"),
    ],
    "dim_magasin": [("S1", "Alpha", "North", "500"), ("S2", "Beta", "South", "900")],
    "dim_temps": [
        ("2022-01-01", "1", "52", "January", "2022"),
        ("2022-02-01", "1", "5", "February", "2022"),
        ("2022-04-15", "15", "15", "April", "2022"),
        ("2023-01-15", "15", "2", "January", "2023"),
    ],
    "ventes": [
        ("2022-01-01", "1", "1", "S1", "2", "5.00", None),
        ("2022-01-01", "2", "1", "S1", "1", "4.00", None),
        ("2022-02-01", "3", "2", "S2", "4", "12.00", None),
        ("2022-04-15", "1", "3", "S2", "3", "7.00", None),
        ("2023-01-15", "3", "1", "S1", "1", "3.00", "paid cash"),
    ],
}

FIRST_LOT = "20230101000000"


def feed(spark: SparkSession, name: str, rows: list[tuple], lot_id: str = FIRST_LOT,
         columns: list[str] | None = None) -> DataFrame:
    """A raw feed of text columns, all rows in one lot."""
    cols = columns or COLUMNS[name]
    schema = ", ".join(f"`{c}` string" for c in cols)
    df = spark.createDataFrame(rows, schema)
    stamp = F.to_timestamp(F.lit(lot_id), "yyyyMMddHHmmss").cast("timestamp_ntz")
    return df.withColumn("lot_id", F.lit(lot_id)).withColumn("recu_a", stamp)


def golden_feeds(spark: SparkSession) -> dict[str, DataFrame]:
    return {name: feed(spark, name, rows) for name, rows in GOLDEN.items()}


def with_lot(feeds: dict[str, DataFrame], name: str, extra: DataFrame) -> dict[str, DataFrame]:
    """The feeds with one more lot appended to ``name``."""
    out = dict(feeds)
    out[name] = feeds[name].unionByName(extra)
    return out


def day(n: int) -> date:
    """The date of a day number; day 0 is Monday, 2 January 2023."""
    return date(2023, 1, 2) + timedelta(n)


def star_of(spark: SparkSession, sales, products=(), clients=()) -> Star:
    """A star with these sales: (day number, product, customer, store, units, amount)."""
    rows = [(day(n), p, c, s, q, Decimal(str(a))) for n, p, c, s, q, a in sales]
    return Star(
        spark.createDataFrame(rows, "date_id date, produit_id string, client_id int, magasin_id string, quantite int, montant decimal(12,2)"),
        spark.createDataFrame(list(products), "produit_id string, categorie string"),
        spark.createDataFrame(list(clients), "client_id int, categorie_client string"), None, None)
