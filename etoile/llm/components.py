"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from etoile.llm.workspace import Workspace


def connected_components(work: Workspace, links: DataFrame, name: str = "components") -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; the component is its smallest node.

    Alternates two rewritings of the links, each of which keeps the components:
    every node hands its smaller neighbours, then its larger ones, to the
    smallest neighbour it knows.  The number of rounds grows with the logarithm
    of the longest path.  Minima are combined before the shuffle and no node's
    neighbours are ever gathered, so that a node with very many links is no
    burden.
    """
    edges = work.store(f"{name}-links", (
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()))
    before = None
    for k in count(1):
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        lowest = edges.groupBy("node").agg(F.min("other").alias("low"))
        edges = lowest.select("node", F.col("low").alias("other")).union(
            edges.join(lowest, "node").where("other <> low").select("other", "low")).distinct()
        both = edges.union(edges.select("other", "node"))
        lowest = both.groupBy("node").agg(F.min("other").alias("low"))
        edges = work.store(f"{name}-{k}", (
            both.join(lowest, "node").where("other > node")
            .select(F.col("other").alias("node"), F.least("node", "low").alias("other")).distinct()))
    roots = edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return edges.select("node", F.col("other").alias("component")).union(roots)
