"""Dashboard measures at scale: sketches and one-pass aggregates with bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etoile.operators.baskets import baskets
from etoile.plans.load import Star
from etoile.plans.reports import fact_with


def approx_distinct_customers_by_store_month(star: Star, rsd: float = 0.01) -> DataFrame:
    """Distinct buying customers per store and calendar month, by HyperLogLog++.

    The sketches merge map-side, so a store holding a large share of the sales
    is no hot spot; ``rsd`` is the relative standard deviation of the estimate.
    """
    return (fact_with(star, "temps").groupBy("magasin_id", "annee", "mois_num")
            .agg(F.approx_count_distinct("client_id", rsd).alias("clients_estimes")))


def approx_basket_value_quantiles(star: Star, accuracy: int = 1000) -> DataFrame:
    """Basket count and approximate median and 90th percentile of basket value per store.

    The rank error of ``percentile_approx`` is at most ``1 / accuracy`` of the
    store's baskets, and its summaries also merge map-side.
    """
    q = F.percentile_approx("valeur", [0.5, 0.9], accuracy)
    g = baskets(star.ventes).groupBy("magasin_id").agg(
        F.count(F.lit(1)).alias("paniers"), q.alias("q"))
    return g.select("magasin_id", "paniers", F.col("q")[0].cast("double").alias("mediane"),
                    F.col("q")[1].cast("double").alias("p90"))


def approx_top_products_by_units(star: Star, share: float = 0.01) -> DataFrame:
    """Products selling at least ``share`` of all units.

    One pass over the fact: the per-product sums are combined map-side (their
    size is bounded by the catalogue), and the grand total is a scalar
    subquery.  The reported units are exact, well within any sketch's error.
    """
    total = star.ventes.agg(F.sum("quantite")).scalar()
    per = star.ventes.groupBy("produit_id").agg(F.sum("quantite").cast("long").alias("unites_estimees"))
    return per.filter(F.col("unites_estimees") >= F.lit(share) * total)
