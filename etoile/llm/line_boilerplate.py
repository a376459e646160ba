"""Removing lines that many sites share, such as menus, notices and licence lines.

How many sites show a line is estimated from HyperLogLog sketches, which merge
wherever lines meet; only lines near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from etoile.llm.workspace import Workspace, keep_keys, small

#: Distinct sites from which a line is boilerplate.
BOILERPLATE_SITES = 5
#: Base-two logarithm of a sketch's registers; its standard error is 1.6 percent.
SKETCH_BITS = 12
#: Estimates within this share of the threshold are replaced by exact counts: over six standard errors.
NEAR = 0.1


def line_key(line: Column) -> Column:
    """A line's hash without the white space around it; null for a blank line, which is never boilerplate."""
    line = F.trim(F.regexp_replace(line, r"[\t\r]", " "))
    return F.when(line != "", F.xxhash64(line))


def boilerplate_lines(work: Workspace, lines: DataFrame, sites: int = BOILERPLATE_SITES) -> DataFrame:
    """(key, n_sites) of the lines in ``lines(key, site)`` that at least ``sites`` distinct sites show."""
    repeated = work.store("repeated", lines.groupBy("key").count().where(F.col("count") >= sites).select("key"))
    spread = work.store("spread", (
        keep_keys(lines.where("site is not null"), repeated, "key").groupBy("key")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_BITS)).alias("n_sites"))
        .where(F.col("n_sites") >= sites * (1 - NEAR))))
    near = work.store("near", spread.where(F.col("n_sites") <= sites * (1 + NEAR)).select("key"))
    exact = (keep_keys(lines.where("site is not null"), near, "key").distinct().groupBy("key")
             .agg(F.count("*").alias("n_sites")).where(F.col("n_sites") >= sites))
    return work.store("boilerplate", spread.where(F.col("n_sites") > sites * (1 + NEAR)).union(exact))


def remove_boilerplate(spark: SparkSession, documents: DataFrame, site: str, sites: int = BOILERPLATE_SITES) -> DataFrame:
    """Texts without their boilerplate lines: doc_id, text, n_lines, n_removed.

    ``documents`` has doc_id, text and the column named by ``site``; rows without a site
    do not count towards a line's spread but are cleaned as well.  Blank lines stay.
    A null text stays null, with no lines.  Each row is cleaned by its own text, also where a doc_id is
    null or repeats.
    """
    work = Workspace(spark, "line-boilerplate")
    texts = documents.select("doc_id", "text", F.col(site).alias("site"), F.xxhash64("text").alias("text_key"))
    split = texts.select("text_key", "site", F.explode(F.split("text", "\n")).alias("line")).select(
        "text_key", "site", line_key(F.col("line")).alias("key")).where("key is not null")
    found = boilerplate_lines(work, split.select("key", "site"), sites)
    drops = work.store("drops", keep_keys(split.select("text_key", "key"), found, "key")
                       .groupBy("text_key").agg(F.collect_set("key").alias("drop")))
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("drop", line_key(line)), F.lit(False)))
    return texts.join(small(drops, "drop"), "text_key", "left").select(
        "doc_id",
        F.when(F.col("drop").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.when(F.col("drop").isNull() | F.col("text").isNull(), 0).otherwise(F.size(lines) - F.size(kept)).alias("n_removed"))
