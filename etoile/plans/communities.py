"""Communities of products that are bought together, for shelf planning and joint promotions."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from etoile.operators.baskets import BASKET_KEY, basket_items
from etoile.plans.load import Star
from etoile.session import stored

#: Rounds in a row without a better division, after which the moves of a level end.
PATIENCE = 3
#: A rise in modularity below this counts as none.
LEAST_RISE = 1e-4


def basket_links(sales: DataFrame) -> DataFrame:
    """(a, b, poids) in both directions: the number of baskets that hold both products."""
    # Most baskets hold one product and link nothing, so only the others are written and joined.
    held = basket_items(sales).withColumn("produits", F.count("*").over(Window.partitionBy(*BASKET_KEY)))
    items = stored(held.where("produits > 1").drop("produits"), "basket-items")
    return (items.withColumnRenamed("produit_id", "a").join(items.withColumnRenamed("produit_id", "b"), list(BASKET_KEY))
            .where("a <> b").groupBy("a", "b").agg(F.count("*").alias("poids")))


def modularity(links: DataFrame, groups: DataFrame) -> float:
    """How much more weight lies inside the groups (a, groupe) than chance would put there.

    ``links`` holds every link in both directions, and twice the inner weight of each node as a
    link to itself.
    """
    ends = links.join(groups, "a").join(groups.select(F.col("a").alias("b"), F.col("groupe").alias("autre")), "b")
    per_group = ends.groupBy("groupe").agg(
        F.sum("poids").alias("total"), F.sum(F.when(F.col("groupe") == F.col("autre"), F.col("poids")).otherwise(0)).alias("dedans"))
    weight = F.sum("total")
    return per_group.agg((F.sum("dedans") / weight - F.sum(F.col("total").cast("double") ** 2) / weight**2).alias("q")).first()["q"]


def _moved(links: DataFrame, degrees: DataFrame, groups: DataFrame, weight: int, turn: int) -> DataFrame:
    """The groups after about half of the nodes have joined the neighbouring group that draws them most.

    If all moved at once, linked nodes would change places for ever.  ``attrait`` is what modularity
    gains when a node that stands alone joins a group.
    """
    totals = groups.join(degrees, "a").groupBy("groupe").agg(F.sum("degre").alias("total"))
    drawn = (links.where("a <> b").join(groups.select(F.col("a").alias("b"), "groupe"), "b")
             .groupBy("a", "groupe").agg(F.sum("poids").alias("vers")))
    here = groups.withColumn("vers", F.lit(0).cast("long"))  # a node may stay where it has no link
    offers = (drawn.unionByName(here).groupBy("a", "groupe").agg(F.sum("vers").alias("vers"))
              .join(totals, "groupe").join(degrees, "a").join(groups.withColumnRenamed("groupe", "ici"), "a"))
    stays = F.col("groupe") == F.col("ici")
    others = F.col("total") - F.when(stays, F.col("degre")).otherwise(0)
    pull = F.col("vers") - F.col("degre").cast("double") * others / weight
    best = offers.groupBy("a").agg(
        F.min("ici").alias("ici"), F.max(F.struct(pull.alias("attrait"), stays.alias("reste"), "groupe")).alias("choix"))
    free = F.xxhash64("a", F.lit(turn)) % 2 == 0
    return best.select("a", F.when(free, F.col("choix.groupe")).otherwise(F.col("ici")).alias("groupe"))


def _best_groups(links: DataFrame) -> tuple[DataFrame, float]:
    """Groups of nodes, each node starting alone and moving while modularity rises."""
    degrees = stored(links.groupBy("a").agg(F.sum("poids").alias("degre")), "degrees")
    weight = degrees.agg(F.sum("degre")).first()[0]
    groups = best = stored(degrees.select("a", F.col("a").alias("groupe")), "groups")
    highest, idle = modularity(links, groups), 0
    for turn in count():
        groups = stored(_moved(links, degrees, groups, weight, turn), "groups")
        reached = modularity(links, groups)
        idle = 0 if reached > highest + LEAST_RISE else idle + 1
        if reached > highest:
            best, highest = groups, reached
        if idle == PATIENCE:
            return best, highest


def product_communities(star: Star) -> DataFrame:
    """The community of each product with sales: produit_id, communaute (its smallest produit_id), taille.

    Products are linked by the number of baskets that hold both.  Each product joins the group of
    neighbours that raises modularity most; then every group becomes one node, and the groups
    join each other in the same way, until modularity stays.  A product that is never bought
    with another is alone.  All rounds are joins and sums over the links; the driver sees only
    the modularity.
    """
    products = star.ventes.select("produit_id").distinct()
    links = stored(basket_links(star.ventes), "links")
    found, before = stored(products.select("produit_id", F.col("produit_id").alias("noeud")), "communities"), None
    while not links.isEmpty():
        groups, reached = _best_groups(links)
        if before is not None and reached <= before + LEAST_RISE:
            break
        before = reached
        found = stored(found.join(groups.withColumnRenamed("a", "noeud"), "noeud", "left")
                       .select("produit_id", F.coalesce("groupe", "noeud").alias("noeud")), "communities")
        links = stored(links.join(groups, "a").join(groups.select(F.col("a").alias("b"), F.col("groupe").alias("autre")), "b")
                       .groupBy(F.col("groupe").alias("a"), F.col("autre").alias("b")).agg(F.sum("poids").alias("poids")), "links")
    named = found.groupBy("noeud").agg(F.min("produit_id").alias("communaute"), F.count("*").alias("taille"))
    return found.join(named, "noeud").select("produit_id", "communaute", "taille")
