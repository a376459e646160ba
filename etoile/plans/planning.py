"""Campaign and stock planning: customer segments and seasonal demand forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from etoile.plans.customers import customer_rfm
from etoile.plans.load import Star
from etoile.session import stored


def customer_segments(star: Star, k: int = 4, seed: int = 7) -> DataFrame:
    """Buying customers split into ``k`` groups by recency, frequency and monetary value.

    Features are the log of each RFM measure, standardised, clustered with
    MLlib's distributed k-means over measures that are written once.  Without sales there are no rows.  Segments are numbered from 0 by decreasing
    mean spend, so that segment 0 is always the most valuable group.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    rfm = stored(customer_rfm(star).select(
        "client_id", "recence_jours", "frequence", "montant_total",
        F.log1p("recence_jours").alias("r"), F.log1p("frequence").alias("f"),
        F.log1p(F.greatest(F.col("montant_total").cast("double"), F.lit(0.0))).alias("m")), "rfm")
    if rfm.isEmpty():
        return rfm.select("client_id", F.lit(0).alias("segment"), "recence_jours", "frequence", "montant_total")
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=["r", "f", "m"], outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
    ])
    scored = pipeline.fit(rfm).transform(rfm)
    order = (scored.groupBy("cluster").agg(F.avg(F.col("montant_total").cast("double")).alias("spend"))
             .select("cluster", (F.row_number().over(Window.orderBy(F.desc("spend"), "cluster")) - 1)
                     .cast("int").alias("segment")))
    return (scored.join(F.broadcast(order), "cluster")
            .select("client_id", "segment", "recence_jours", "frequence", "montant_total"))


def seasonal_demand_forecast(star: Star, horizon: int = 3) -> DataFrame:
    """Units expected per category and store for the ``horizon`` months after the last sale.

    A store's units of the last twelve months are spread over the calendar as the category sells in
    all stores (over up to three whole years), and grow as the category did from the twelve months
    before.  Months without sales count as zero, so what no longer sells is forecast at zero.  With
    less than a year of sales all months are alike; with less than two nothing grows.
    """
    months = (star.ventes.join(star.produits.select("produit_id", "categorie"), "produit_id")
              .groupBy("categorie", "magasin_id", (F.year("date_id") * 12 + F.month("date_id") - 1).alias("idx"))
              .agg(F.sum("quantite").alias("unites")))
    first, last = star.ventes.agg(F.min("date_id"), F.max("date_id")).first()
    if last is None:
        return months.select("categorie", "magasin_id", F.lit(0).alias("annee"), F.lit(0).alias("mois_num"), F.lit(0.0).alias("unites_prevues"))
    end = last.year * 12 + last.month - 1
    years = min((end - first.year * 12 - first.month + 2) // 12, 3)

    def units(of: int) -> Column:
        """Units of the twelve months that end ``of`` years before the last month."""
        return F.coalesce(F.sum(F.when((F.col("idx") > end - 12 * of - 12) & (F.col("idx") <= end - 12 * of), F.col("unites"))), F.lit(0))

    growth = F.coalesce(F.try_divide(units(0), units(1)), F.lit(1.0)) if years > 1 else F.lit(1.0)
    category = months.groupBy("categorie").agg(growth.alias("croissance"))
    season = (months.where(F.col("idx") > end - 12 * years).groupBy("categorie", (F.col("idx") % 12).alias("mois")).agg(F.sum("unites").alias("u"))
              .withColumn("part", F.col("u") / F.sum("u").over(Window.partitionBy("categorie"))).drop("u"))
    targets = (months.groupBy("categorie", "magasin_id").agg(units(0).alias("an"))
               .withColumn("idx", F.explode(F.sequence(F.lit(end + 1), F.lit(end + horizon)))).withColumn("mois", F.col("idx") % 12))
    part = F.coalesce("part", F.lit(0.0)) if years else F.lit(1 / 12)
    return (targets.join(category, "categorie").join(season, ["categorie", "mois"], "left")
            .select("categorie", "magasin_id", F.floor(F.col("idx") / 12).cast("int").alias("annee"), (F.col("mois") + 1).cast("int").alias("mois_num"),
                    (F.col("an") * part * F.col("croissance")).alias("unites_prevues"))
            .orderBy("categorie", "magasin_id", "annee", "mois_num"))


def store_season_stock_levels(star: Star, service: float = 0.95) -> DataFrame:
    """The stock with which a store meets a week's demand in at least the share ``service`` of all weeks.

    A week is any seven days in a row between the first and the last sale; it belongs to the
    quarter of its last day, all years together, and counts even without a sale.  Returns
    magasin_id, produit_id, trimestre, niveau (at least 1) and demande_max, the highest demand of
    any week.  Only weeks with sales become rows; the others are counted from the calendar.

    The days on which a store sold a product are brought together once, at most one row per day;
    all later steps stay in the same task.
    """
    sold = (star.ventes.groupBy("magasin_id", "produit_id", "date_id").agg(F.sum("quantite").alias("unites"))
            .repartition("magasin_id", "produit_id"))
    span = star.ventes.agg(F.date_add(F.min("date_id"), 6).alias("du"), F.max("date_id").alias("au")).where("du <= au")
    ends = span.select(F.explode(F.sequence("du", "au")).alias("fin"))
    weeks = ends.groupBy(F.quarter("fin").alias("trimestre")).agg(F.count("*").alias("semaines"))
    demand = (sold.select("magasin_id", "produit_id", "unites", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(6)), lambda n: F.date_add("date_id", n))).alias("fin"))
        .groupBy("magasin_id", "produit_id", "fin").agg(F.sum("unites").alias("demande")).join(F.broadcast(ends), "fin", "left_semi"))
    series = ["magasin_id", "produit_id", "trimestre"]
    levels = demand.groupBy("magasin_id", "produit_id", F.quarter("fin").alias("trimestre"), "demande").agg(F.count("*").alias("n"))
    group = Window.partitionBy(series)
    above = F.coalesce(F.sum("n").over(group.orderBy(F.desc("demande")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    met = (levels.withColumn("au_dessus", above).withColumn("avec_vente", F.sum("n").over(group)).join(F.broadcast(weeks), "trimestre")
           .withColumn("suffit", (F.col("semaines") - F.col("au_dessus")) / F.col("semaines") >= service)
           .withColumn("sans_stock", (F.col("semaines") - F.col("avec_vente")) / F.col("semaines") >= service))
    return met.where("not sans_stock").groupBy(series).agg(
        F.min(F.when(F.col("suffit"), F.col("demande"))).alias("niveau"), F.max("demande").alias("demande_max"))
