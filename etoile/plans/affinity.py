"""Market-basket analysis: product pairs bought together and frequent category sets.

Both use the Apriori property: a set can only be frequent if each of its
items is.  Items below the threshold are dropped before any pair or set is
formed, so the work is bounded by the frequent items rather than by the
catalogue.  Item sets are counted over distinct basket contents, weighted by
how many baskets share them.
"""

from __future__ import annotations

import uuid
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etoile.operators.baskets import BASKET_KEY, basket_items
from etoile.session import shared_folder
from etoile.plans.load import Star


def basket_product_pairs(star: Star, min_paniers: int = 20) -> DataFrame:
    """Product pairs found together in at least ``min_paniers`` baskets, with support,
    confidence both ways and lift."""
    items = basket_items(star.ventes)
    n_item = items.groupBy("produit_id").agg(F.count(F.lit(1)).alias("n"))
    frequent = n_item.filter(F.col("n") >= min_paniers)
    kept = items.join(frequent.select("produit_id"), "produit_id", "left_semi")
    a = kept.select(*BASKET_KEY, F.col("produit_id").alias("produit_a"))
    b = kept.select(*BASKET_KEY, F.col("produit_id").alias("produit_b"))
    pairs = (a.join(b, list(BASKET_KEY)).filter(F.col("produit_a") < F.col("produit_b"))
             .groupBy("produit_a", "produit_b").agg(F.count(F.lit(1)).alias("paniers"))
             .filter(F.col("paniers") >= min_paniers))
    total = star.ventes.select(*BASKET_KEY).distinct().agg(F.count(F.lit(1))).scalar()
    na = frequent.select(F.col("produit_id").alias("produit_a"), F.col("n").alias("na"))
    nb = frequent.select(F.col("produit_id").alias("produit_b"), F.col("n").alias("nb"))
    p = F.col("paniers").cast("double")
    return (pairs.join(na, "produit_a").join(nb, "produit_b")
            .select("produit_a", "produit_b", "paniers",
                    (p / total).alias("support"),
                    (p / F.col("na")).alias("confiance_ab"),
                    (p / F.col("nb")).alias("confiance_ba"),
                    (p * total / (F.col("na").cast("double") * F.col("nb"))).alias("lift")))


def frequent_itemsets(star: Star, min_support: float = 0.01) -> DataFrame:
    """Every non-empty set of product categories held by at least ``min_support`` of baskets.

    Baskets are reduced to their frequent categories, and identical baskets are
    counted once.  Sets grow by one category at a time, and only sets that are
    still frequent are extended, so a basket with many categories costs no more
    than the frequent sets it holds.
    """
    cats = (star.ventes.select(*BASKET_KEY, "produit_id")
            .join(star.produits.select("produit_id", "categorie"), "produit_id")
            .select(*BASKET_KEY, "categorie").distinct())
    total = star.ventes.select(*BASKET_KEY).distinct().agg(F.count(F.lit(1))).scalar()
    per_cat = cats.groupBy("categorie").agg(F.count(F.lit(1)).alias("n"))
    frequent = per_cat.filter(F.col("n") / total >= min_support).select("categorie")
    folder = f"{shared_folder(star.ventes.sparkSession)}/itemsets-{uuid.uuid4().hex}"

    def stored(name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/{name}")

    baskets = stored("baskets", (
        cats.join(frequent, "categorie", "left_semi")
        .groupBy(*BASKET_KEY).agg(F.array_sort(F.collect_set("categorie")).alias("items"))
        .groupBy("items").agg(F.count(F.lit(1)).alias("w"))))
    held = baskets.select("items", "w", F.expr("cast(array() as array<string>)").alias("categories"))
    found = None
    for size in count(1):
        # Categories are added in order, so every set is reached in one way.
        larger = held.select("items", "w", F.explode(F.expr(
            "transform(filter(items, x -> x > coalesce(try_element_at(categories, -1), '')), x -> concat(categories, array(x)))"
        )).alias("categories"))
        level = stored(f"size-{size}", (
            larger.groupBy("categories").agg(F.sum("w").alias("paniers"))
            .withColumn("support", F.col("paniers") / total).filter(F.col("support") >= min_support)))
        found = level if found is None else found.unionByName(level)
        if level.isEmpty():
            break
        held = stored(f"held-{size}", larger.join(level.select("categories"), "categories", "left_semi").select("items", "w", "categories"))
    return found.select("categories", F.size("categories").cast("int").alias("taille"), "paniers", "support")
