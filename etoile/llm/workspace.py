"""Intermediate tables of one run, kept in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etoile.session import shared_folder

#: Rows of a narrow table that every executor may hold (some 50 bytes each).
BROADCAST_ROWS = 1_000_000


class Workspace:
    """A new folder below ``spark.checkpoint.dir``, which every executor reaches.

    Tables written here cut the lineage: a lost executor costs only its own tasks.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = f"{shared_folder(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"

    def store(self, name: str, table: DataFrame) -> DataFrame:
        """Write ``table`` and return it as read back."""
        path = f"{self.path}/{name}"
        table.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(table.schema).parquet(path)


def small(table: DataFrame, listed: str | None = None) -> DataFrame:
    """A stored table, marked for broadcast if it has at most BROADCAST_ROWS rows; an array ``listed`` counts by its elements as well."""
    rows = table.agg(F.sum(1 + F.size(listed)) if listed else F.count("*")).first()[0] or 0
    return F.broadcast(table) if rows <= BROADCAST_ROWS else table


def keep_keys(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """The rows whose ``on`` is among ``keys``, a stored table.

    Few keys go to every executor, so that wide rows need no shuffle; many make
    Spark shuffle both sides.
    """
    return rows.join(small(keys.select(on)), on, "left_semi")
