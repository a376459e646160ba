"""A folder of Parquet tables with a commit log, so that loads are all-or-nothing.

Layout under the warehouse root::

    <table>/attempt=<id>/[<partition>=<value>/]part-*.parquet   data written by one run
    _audit/rejected/<table>/attempt=<id>/lot_id=<lot>/*.csv      rejected raw rows per lot
    _audit/processed/<table>/attempt=<id>/lot_id=<lot>/*.csv     accepted cleaned rows per lot
    _work/<table>/attempt=<id>/                                  a run's tagged batch
    _log/<table>/attempt=<id>/part-*.json                        one commit record per run

A run writes everything under a fresh attempt id, then writes its commit
record as a single file.  Readers only look at what the newest record names,
so a run that stops half way is invisible and the next run simply starts
again from the last committed lot.  Nothing is ever overwritten or deleted;
one writer per table is assumed.

A commit record lists the live data folders of the table (a partitioned table
keeps the folders of the partitions a run did not touch) and one row per lot
the run applied, with its counts and status.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LOG_SCHEMA = StructType([
    StructField("seq", LongType()),
    StructField("table_name", StringType()),
    StructField("attempt", StringType()),
    StructField("committed_at", TimestampNTZType()),
    StructField("kind", StringType()),
    StructField("part", StringType()),
    StructField("path", StringType()),
    StructField("lot_id", StringType()),
    StructField("recu_a", TimestampNTZType()),
    StructField("rows_read", LongType()),
    StructField("rows_rejected", LongType()),
    StructField("rows_loaded", LongType()),
    StructField("status", StringType()),
    StructField("source_seq", LongType()),
])

LOT_COLUMNS = ("lot_id", "recu_a", "rows_read", "rows_rejected", "rows_loaded", "status")


@dataclass
class TableState:
    """What the newest commit of a table says: its sequence number, data folders and last lot."""

    seq: int = 0
    parts: dict[str, str] = field(default_factory=dict)
    last_lot: str | None = None
    source_seq: int | None = None


def missing_path(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err)


class Warehouse:
    """Versioned Parquet tables plus per-lot audit output under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # paths -----------------------------------------------------------------
    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def audit_path(self, kind: str, table: str, attempt: str) -> str:
        return self.path("_audit", kind, table, f"attempt={attempt}")

    @staticmethod
    def new_attempt() -> str:
        stamp = datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S")
        return f"{stamp}-{uuid.uuid4().hex[:12]}"

    # the log ---------------------------------------------------------------
    def log(self, table: str | None = None) -> DataFrame:
        """Every committed log record, of one table or of all of them."""
        where = self.path("_log", table) if table else self.path("_log")
        try:
            return (self.spark.read.schema(LOG_SCHEMA)
                    .option("recursiveFileLookup", "true").json(where))
        except AnalysisException as err:
            if missing_path(err):
                return self.spark.createDataFrame([], LOG_SCHEMA)
            raise

    def state(self, table: str) -> TableState:
        """The newest commit of a table.  Only log metadata reaches the driver."""
        log = self.log(table)
        head = log.agg(F.max("seq").alias("seq"),
                       F.max(F.when(F.col("kind") == "lot", F.col("lot_id"))).alias("last_lot")).first()
        if head is None or head["seq"] is None:
            return TableState()
        source = log.filter((F.col("seq") == head["seq"]) & (F.col("kind") == "commit")).first()
        parts = (log.filter((F.col("seq") == head["seq"]) & (F.col("kind") == "part"))
                    .select("part", "path").collect())
        return TableState(int(head["seq"]), {r["part"]: r["path"] for r in parts}, head["last_lot"],
                          source["source_seq"] if source else None)

    def lots(self, table: str | None = None) -> DataFrame:
        """Per committed lot: table, lot, counts and status, from the newest record of the lot.

        A lot is recorded again when a later run re-evaluates it; its newest
        record, and the audit output of that run, are the ones that hold.
        """
        records = self.log(table).filter(F.col("kind") == "lot")
        newest = records.groupBy("table_name", "lot_id").agg(F.max("seq").alias("seq"))
        return (records.join(newest, ["table_name", "lot_id", "seq"], "left_semi")
                .select("table_name", "attempt", *LOT_COLUMNS))

    def attempts(self, table: str) -> list[str]:
        """Attempts of a table's committed runs, oldest first (log metadata only)."""
        rows = self.log(table).filter(F.col("kind") == "commit").select("seq", "attempt").collect()
        return [r["attempt"] for r in sorted(rows, key=lambda r: r["seq"])]

    # data ------------------------------------------------------------------
    def read(self, table: str, schema: StructType, parts: list[str] | None = None,
             state: TableState | None = None) -> DataFrame:
        """The committed content of a table, optionally only some of its partitions."""
        state = state or self.state(table)
        paths = [p for k, p in sorted(state.parts.items()) if parts is None or k in parts]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def write_data(self, table: str, attempt: str, df: DataFrame,
                   partition_col: str | None, parts: list[str], placed: bool = False) -> dict[str, str]:
        """Write a new version of some partitions (or of the whole table); return their folders.

        The rebalance hint lets adaptive execution cut the output into files of
        the advisory size, splitting a large partition over several writers.  Rows that
        are ``placed`` already lie together by partition and are written where they are.
        """
        where = self.path(table, f"attempt={attempt}")
        if partition_col is None:
            df.hint("rebalance").write.mode("errorifexists").parquet(where)
            return {"": where}
        (df if placed else df.hint("rebalance", partition_col)).write.mode("errorifexists").partitionBy(partition_col).parquet(where)
        return {p: f"{where}/{partition_col}={p}" for p in parts}

    def commit(self, table: str, attempt: str, seq: int, parts: dict[str, str],
               lots: DataFrame | None = None, source_seq: int | None = None) -> None:
        """Make a run visible: write its commit record as one file.

        ``lots`` lists the lots the run applied; a table derived from another
        one records instead the ``source_seq`` of the commit it reflects.
        """
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        head = [(seq, table, attempt, now, "commit", None, None, None, None, None, None, None, None,
                 source_seq)]
        head += [(seq, table, attempt, now, "part", k, v, None, None, None, None, None, None, None)
                 for k, v in sorted(parts.items())]
        meta = self.spark.createDataFrame(head, LOG_SCHEMA)
        if lots is None:
            meta.coalesce(1).write.mode("errorifexists").json(self.path("_log", table, f"attempt={attempt}"))
            return
        lot_rows = lots.select(
            F.lit(seq).cast("long").alias("seq"), F.lit(table).alias("table_name"),
            F.lit(attempt).alias("attempt"), F.lit(now).cast("timestamp_ntz").alias("committed_at"),
            F.lit("lot").alias("kind"), F.lit(None).cast("string").alias("part"),
            F.lit(None).cast("string").alias("path"), *LOT_COLUMNS,
            F.lit(None).cast("long").alias("source_seq"))
        (meta.unionByName(lot_rows).coalesce(1)
             .write.mode("errorifexists").json(self.path("_log", table, f"attempt={attempt}")))
