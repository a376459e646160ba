"""Comparing all members of a bucket with each other in groups of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members of a bucket in one block; a task compares two blocks at a time.
BLOCK_MEMBERS = 1000


def pair_blocks(members: DataFrame, member: str, details: DataFrame) -> DataFrame:
    """The members of each ``key``, dealt into blocks, once for each block they meet.

    Rows of one (key, low, high) hold the blocks ``low`` and ``high`` and lie together,
    sorted by member, for ``block_groups``.  ``details`` adds columns by ``member``.
    Buckets with one member are left out.
    """
    sizes = members.groupBy("key").agg(F.count("*").alias("size_of_key")).where("size_of_key > 1")
    return (
        members.join(sizes.select("key", F.ceil(F.col("size_of_key") / BLOCK_MEMBERS).cast("int").alias("blocks")), "key")
        .join(details, member)
        .withColumn("block", F.pmod(F.hash(member), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("other", "blocks")
        .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high", member))


def block_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of one pair of blocks after another, whatever batches they come in."""
    held, of = [], None
    for batch in batches:
        for row in batch.to_pylist():
            if (at := (row["key"], row["low"], row["high"])) != of:
                if len(held) > 1:
                    yield held
                held, of = [], at
            held.append(row)
    if len(held) > 1:
        yield held
