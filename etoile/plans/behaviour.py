"""How customers and sales behave: reaction to prices, time until new customers return, unusual days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from etoile.plans.load import Star


def category_price_elasticity(star: Star) -> DataFrame:
    """How strongly units react to price, per category: categorie, elasticite, produits, mois_produits.

    ``elasticite`` is the common slope of ln(units) over ln(price) in all months of a category's
    products, each with a level of its own.  A slope within products needs only each product's
    variance and covariance, which merge from partial sums.  Price is revenue per unit.  Months
    without revenue and products with a single month are left out.  Null if no price varies.
    """
    months = (star.ventes.groupBy("produit_id", F.trunc("date_id", "month").alias("mois"))
              .agg(F.sum("quantite").cast("long").alias("unites"), F.sum("montant").alias("ca")).where("ca <> 0"))
    # Whole cents over whole units: equal prices give equal numbers, so a constant price has no variance at all.
    price, units = F.log((F.col("ca") * 100).cast("long") / F.col("unites")), F.log("unites")
    n = F.count("*")
    products = months.groupBy("produit_id").agg(
        n.alias("mois"), (F.var_pop(price) * n).alias("xx"), (F.covar_pop(price, units) * n).alias("xy")).where("mois >= 2")
    return products.join(star.produits.select("produit_id", "categorie"), "produit_id").groupBy("categorie").agg(
        F.try_divide(F.sum("xy"), F.sum("xx")).alias("elasticite"), n.alias("produits"), F.sum("mois").alias("mois_produits"))


def new_customer_return_curve(star: Star) -> DataFrame:
    """The share of new customers who have not come back, by days since their first visit.

    Customers who have not returned by the last day of sales count as at risk up to then (a
    Kaplan-Meier curve).  One row per categorie_client and number of days after which somebody
    returned: jours, a_risque (customers still away until then), retours, part_sans_retour.
    """
    visits = star.ventes.select("client_id", "date_id").distinct()
    by_date = Window.partitionBy("client_id").orderBy("date_id")
    first = visits.select("client_id", "date_id", F.lead("date_id").over(by_date).alias("retour"), F.row_number().over(by_date).alias("visite")).where("visite = 1")
    last = star.ventes.agg(F.max("date_id")).scalar()
    waits = first.select("client_id", F.date_diff(F.coalesce("retour", last), "date_id").alias("jours"), F.col("retour").isNotNull().alias("revenu"))
    counts = waits.join(star.clients.select("client_id", "categorie_client"), "client_id").groupBy("categorie_client", "jours").agg(
        F.count("*").alias("n"), F.count_if("revenu").alias("retours"))
    group = Window.partitionBy("categorie_client")
    risk = counts.withColumn("a_risque", F.sum("n").over(group.orderBy(F.desc("jours")))).where("retours > 0")
    away = F.product(1 - F.col("retours") / F.col("a_risque")).over(group.orderBy("jours"))
    return risk.select("categorie_client", "jours", "a_risque", "retours", away.alias("part_sans_retour"))


def _median_of(values: Column) -> Column:
    """The median of an array without nulls; null if it is empty."""
    n = F.size(values)
    ordered = F.array_sort(values)
    return F.when(n > 0, (F.get(ordered, F.floor((n - 1) / 2).cast("int")) + F.get(ordered, F.floor(n / 2).cast("int"))).cast("double") / 2)


def unusual_sales_days(star: Star, seuil: float = 3.5) -> DataFrame:
    """Days on which a store sold far more or less than expected: magasin_id, date_id, chiffre_affaires, attendu, score.

    Every day from a store's first to its last sale counts, with revenue 0 if it sold nothing.
    ``attendu`` is the median of the same weekday in the four weeks before and after.  ``score`` is
    how far the day's deviation lies from the store's median deviation, in units of the median
    absolute deviation (times 1.4826, which makes it a standard deviation for normal errors).  Days
    with a score beyond ``seuil`` either way are returned; stores that never deviate have none.
    """
    sold = star.ventes.groupBy("magasin_id", "date_id").agg(F.sum("montant").alias("ca"))
    days = (sold.groupBy("magasin_id").agg(F.min("date_id").alias("du"), F.max("date_id").alias("au"))
            .select("magasin_id", F.explode(F.sequence("du", "au")).alias("date_id"))
            .join(sold, ["magasin_id", "date_id"], "left")
            .select("magasin_id", "date_id", F.coalesce("ca", F.lit(0)).cast("decimal(22,2)").alias("chiffre_affaires")))
    by_date = Window.partitionBy("magasin_id").orderBy("date_id")
    near = F.array_compact(F.array(*[F.lag("chiffre_affaires", 7 * week).over(by_date) for week in (-4, -3, -2, -1, 1, 2, 3, 4)]))
    days = days.withColumn("proches", near).withColumn("attendu", _median_of(F.col("proches"))).where("attendu is not null").drop("proches")
    days = days.withColumn("e", F.col("chiffre_affaires").cast("double") - F.col("attendu"))
    middle = days.groupBy("magasin_id").agg(F.median("e").alias("m"))
    days = days.join(middle, "magasin_id")
    spread = days.groupBy("magasin_id").agg((1.4826 * F.median(F.abs(F.col("e") - F.col("m")))).alias("s")).where("s > 0")
    return (days.join(spread, "magasin_id").withColumn("score", (F.col("e") - F.col("m")) / F.col("s")).where(F.abs("score") > seuil)
            .select("magasin_id", "date_id", "chiffre_affaires", "attendu", "score"))
