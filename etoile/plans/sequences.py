"""Products that customers buy one after another, to time follow-up offers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from etoile.plans.load import Star
from etoile.session import stored


def purchase_sequences(star: Star, ecart_max: int = 30, min_support: float = 0.01, min_clients: int = 20) -> DataFrame:
    """Sequences of products that enough customers follow: sequence, longueur, clients, support.

    A customer follows a sequence if it bought each product on a later day than the one before,
    at most ``ecart_max`` days later.  Sequences have two or more products, followed by at least
    ``min_clients`` customers and the share ``min_support`` of all customers with sales.

    Sequences grow by one product at a time.  For each customer only the days on which a
    sequence can end are kept, so a customer's rows are bounded by the calendar.  A sequence is
    only extended by products that often follow its last one, since every part of a frequent
    sequence is frequent.
    """
    customers = star.ventes.select("client_id").distinct().count()

    def frequent(rows: DataFrame, key: str) -> DataFrame:
        found = rows.groupBy(key).agg(F.count("*").alias("clients")).withColumn("support", F.col("clients") / F.lit(customers))
        return found.where((F.col("clients") >= min_clients) & (F.col("support") >= min_support))

    def ends(earlier: str, later: str) -> Column:
        return F.filter(later, lambda day: F.exists(earlier, lambda before: F.date_diff(day, before).between(1, ecart_max)))

    # A product has at least as many sales as customers, so most rare products go before any customer's days are gathered.
    sold = star.ventes.join(frequent(star.ventes, "produit_id"), "produit_id", "left_semi").select("client_id", "produit_id", "date_id")
    days = stored(sold.groupBy("client_id", "produit_id").agg(F.collect_set("date_id").alias("jours")), "purchase-days")
    bought = stored(days.join(frequent(days, "produit_id"), "produit_id", "left_semi").select("client_id", "produit_id", "jours"), "frequent-purchases")
    held = bought.select("client_id", F.array("produit_id").alias("sequence"), F.col("jours").alias("fins"))
    levels: list[DataFrame] = []
    while not levels or not levels[-1].isEmpty():
        if levels:
            follows = levels[0].select(F.col("sequence")[0].alias("dernier"), F.col("sequence")[1].alias("produit_id"))
            steps = held.withColumn("dernier", F.element_at("sequence", -1)).join(follows, "dernier").join(bought, ["client_id", "produit_id"])
        else:
            steps = held.join(bought, "client_id")
        longer = stored(steps.select("client_id", F.concat("sequence", F.array("produit_id")).alias("sequence"), ends("fins", "jours").alias("fins"))
                        .where(F.size("fins") > 0), "longer-sequences")
        levels.append(stored(frequent(longer, "sequence"), "frequent-sequences"))
        held = longer.join(levels[-1], "sequence", "left_semi")
    return reduce(DataFrame.union, levels).select("sequence", F.size("sequence").alias("longueur"), "clients", "support")
