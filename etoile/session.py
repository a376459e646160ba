"""Spark session settings and the shared folder where jobs keep their tables."""

from __future__ import annotations

import math
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Rows that one task groups by keys of which most occur once.
ROWS_PER_GROUPING = 500_000

# Settings the jobs are written for: adaptive execution (runtime join choice,
# partition coalescing and skew splitting), ANSI semantics, UTC timestamps.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "etoile",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` entries take precedence."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir`` (the session's checkpoint folder).

    On a local master with no such folder set, a fresh temporary folder is
    created and set; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="etoile-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the whole cluster")
    return sc.getCheckpointDir()


def bound_batches(spark: SparkSession, rows: int = 2000) -> None:
    """Hand at most ``rows`` rows at once to Python from now on.

    A batch is held by Spark and by its Python worker at the same time, so whole texts need smaller
    batches than the narrow rows that Spark's default is made for.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    now = int(spark.conf.get(setting))
    if now <= 0 or now > rows:
        spark.conf.set(setting, rows)


def stored(table: DataFrame, name: str) -> DataFrame:
    """``table`` written to a new folder of the shared one and read back, for results that several steps use."""
    path = f"{shared_folder(table.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def grouping_tasks(rows: DataFrame) -> int:
    """How many tasks group ``rows`` with at most about ROWS_PER_GROUPING each; counts them."""
    return max(1, math.ceil(rows.count() / ROWS_PER_GROUPING))


def dealt(rows: DataFrame, *keys: str) -> DataFrame:
    """``rows`` brought together by ``keys``, at most about ROWS_PER_GROUPING to a task.

    For grouping by keys of which most occur once.  Summing such rows before they are shuffled saves
    nothing, and a task that reads a well-compressed file would hold, or spill, a group for each of
    its many million rows.  ``rows`` are counted first, so they should be cheap to read.
    """
    return rows.repartition(grouping_tasks(rows), *keys)
