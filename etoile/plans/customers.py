"""Customer and basket analytics over the stored star.

Per-customer results are aggregates keyed by ``client_id``, over baskets where
these matter, so a very loyal customer is no hot spot; the reference date of
recency measures is a scalar subquery, not a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from etoile.operators.baskets import baskets, customer_baskets
from etoile.plans.load import Star

CA = "chiffre_affaires"


def purchase_frequency(star: Star) -> DataFrame:
    """Baskets per customer who bought anything, most first."""
    return (customer_baskets(star.ventes).groupBy("client_id").agg(F.count(F.lit(1)).alias("baskets"))
            .orderBy(F.desc("baskets"), "client_id"))


def average_basket(star: Star) -> DataFrame:
    """Per store: revenue divided by its number of baskets."""
    return (baskets(star.ventes).groupBy("magasin_id")
            .agg((F.sum("valeur").cast("double") / F.count(F.lit(1))).alias("average_basket"))
            .orderBy("magasin_id"))


def basket_size_distribution(star: Star) -> DataFrame:
    """Baskets and their revenue by number of lines."""
    return (baskets(star.ventes).groupBy(F.col("lignes").alias("lignes_par_panier"))
            .agg(F.count(F.lit(1)).alias("paniers"), F.sum("valeur").alias(CA))
            .orderBy("lignes_par_panier"))


def _last_sale_date(star: Star):
    return star.ventes.agg(F.max("date_id")).scalar()


def customer_rfm(star: Star) -> DataFrame:
    """Recency, frequency and monetary value per buying customer, as of the last sale date."""
    per = customer_baskets(star.ventes).groupBy("client_id").agg(
        F.max("date_id").alias("derniere_visite"),
        F.count(F.lit(1)).alias("frequence"),
        F.sum("valeur").alias("montant_total"))
    return per.select(
        "client_id", "derniere_visite",
        F.date_diff(_last_sale_date(star), "derniere_visite").cast("int").alias("recence_jours"),
        "frequence", "montant_total",
        (F.col("montant_total").cast("double") / F.col("frequence")).alias("panier_moyen"))


def top_customers(star: Star, k: int = 100) -> DataFrame:
    """The k customers with the highest revenue, with their category and basket count."""
    per = customer_baskets(star.ventes).groupBy("client_id").agg(
        F.sum("valeur").alias(CA), F.count(F.lit(1)).alias("paniers"))
    top = per.orderBy(F.desc(CA), "client_id").limit(k)
    top = top.join(star.clients.select("client_id", "categorie_client"), "client_id", "left")
    # A window over the k kept rows only.
    rank = F.row_number().over(Window.orderBy(F.desc(CA), "client_id")).cast("int")
    return (top.select(rank.alias("rang"), "client_id", "categorie_client", CA, "paniers")
            .orderBy("rang"))


def _active_months(star: Star) -> DataFrame:
    """Distinct (customer, month index) of sales, with the customer's first month index."""
    m = star.ventes.select(
        "client_id", (F.year("date_id") * 12 + F.month("date_id") - 1).alias("mois_idx")).distinct()
    return m.withColumn("premier_idx", F.min("mois_idx").over(Window.partitionBy("client_id")))


def new_vs_returning_customers(star: Star) -> DataFrame:
    """Per calendar month: buying customers, those buying for the first time, and the others."""
    m = _active_months(star)
    g = m.groupBy("mois_idx").agg(
        F.count(F.lit(1)).alias("clients"),
        F.count(F.when(F.col("mois_idx") == F.col("premier_idx"), 1)).alias("nouveaux"))
    return (g.select((F.floor(F.col("mois_idx") / 12)).cast("int").alias("annee"),
                     (F.col("mois_idx") % 12 + 1).cast("int").alias("mois_num"),
                     "clients", "nouveaux", (F.col("clients") - F.col("nouveaux")).alias("fideles"))
            .orderBy("annee", "mois_num"))


def customer_cohort_retention(star: Star) -> DataFrame:
    """Of the customers first buying in a month, how many buy again k months later."""
    m = _active_months(star).withColumn("ecart", (F.col("mois_idx") - F.col("premier_idx")).cast("int"))
    g = m.groupBy("premier_idx", "ecart").agg(F.count(F.lit(1)).alias("actifs"))
    size = F.max(F.when(F.col("ecart") == 0, F.col("actifs"))).over(Window.partitionBy("premier_idx"))
    cohort = F.make_date(F.floor(F.col("premier_idx") / 12).cast("int"),
                         (F.col("premier_idx") % 12 + 1).cast("int"), F.lit(1))
    return (g.withColumn("taille", size)
            .select(cohort.alias("cohorte"), "ecart", "actifs", "taille",
                    (F.col("actifs") / F.col("taille")).alias("taux"))
            .orderBy("cohorte", "ecart"))


def customer_main_store(star: Star) -> DataFrame:
    """Each buying customer's store with the most of its baskets, and its loyalty to it."""
    per_store = customer_baskets(star.ventes).groupBy("client_id", "magasin_id").agg(
        F.count(F.lit(1)).alias("n"))
    # min_by over (-baskets, store): most baskets first, then the smallest store code.
    g = per_store.groupBy("client_id").agg(
        F.min_by("magasin_id", F.struct(-F.col("n"), F.col("magasin_id"))).alias("magasin_principal"),
        F.max("n").alias("paniers_principal"),
        F.sum("n").alias("paniers"),
        F.count(F.lit(1)).alias("magasins"))
    return g.select("client_id", "magasin_principal", "paniers_principal", "paniers",
                    (F.col("paniers_principal") / F.col("paniers")).alias("fidelite"), "magasins")


def inactive_customers(star: Star, days: int = 90) -> DataFrame:
    """Stored customers without a purchase in the last ``days`` days of data, or never."""
    last = star.ventes.groupBy("client_id").agg(F.max("date_id").alias("derniere_visite"))
    cutoff = F.date_sub(_last_sale_date(star), days - 1)
    return (star.clients.join(last, "client_id", "left")
            .filter(F.col("derniere_visite").isNull() | (F.col("derniere_visite") < cutoff))
            .select("client_id", "categorie_client", "ville", "derniere_visite",
                    F.col("derniere_visite").isNull().alias("jamais")))
