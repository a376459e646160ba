"""Audit output: per-lot CSV folders of rejected raw rows and of accepted clean rows.

Both are written with one partitioned write (``lot_id=<lot>`` folders), so the
number of Spark jobs does not grow with the number of lots.  Values are
written and read back verbatim: no trimming, NULL distinct from the empty
string (written as backslash-N), embedded quotes doubled and line breaks kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# NULL is written as \N, as PostgreSQL's COPY does, so that it stays distinct
# from the empty string.  Text that starts with a backslash gets a second one.
NULL_MARK = "\\N"

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARK,
}
READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARK,
    "mode": "FAILFAST",
}


def _texts(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType) and f.name != "lot_id"]


def _marked(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.when(F.col(c).startswith("\\"), F.concat(F.lit("\\"), c)).otherwise(F.col(c)) for c in _texts(df)})


def _unmarked(df: DataFrame) -> DataFrame:
    return df.withColumns({c: F.when(F.col(c).startswith("\\"), F.expr(f"substring(`{c}`, 2)")).otherwise(F.col(c)) for c in _texts(df)})


def write_lots_csv(df: DataFrame, path: str, lot_rows: DataFrame,
                   rows_per_file: int = 1_000_000) -> None:
    """Write rows as one headed CSV folder per lot under ``path``.

    ``lot_rows`` gives each lot's row count (``lot_id``, ``rows_read``): a lot
    is cut into ``ceil(rows / rows_per_file)`` files by a hash of the row, so a
    small lot is one file, a large one is spread over several writers, and the
    lots themselves are spread over all tasks.  The hash makes a retried task
    write the same rows.
    """
    spark = df.sparkSession
    splits = lot_rows.select(
        "lot_id", F.greatest(F.lit(1), F.ceil(F.col("rows_read") / rows_per_file)).alias("_splits"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [c for c in df.columns if c != "lot_id"]
    keyed = (df.join(F.broadcast(splits), "lot_id")
               .withColumn("_split", F.pmod(F.xxhash64(*cols), F.col("_splits")))
               .drop("_splits"))
    (_marked(keyed.repartition(parts, "lot_id", "_split").drop("_split"))
          .write.mode("errorifexists").options(**CSV_OPTIONS).partitionBy("lot_id").csv(path))


def write_empty_lots_csv(lots: DataFrame, columns: list[str], path: str) -> None:
    """A header-only CSV folder for each of ``lots``, which loaded with no accepted row."""
    (lots.select("lot_id", F.lit(",".join(columns)).alias("value"))
     .write.mode("append").partitionBy("lot_id").text(path))


def read_lots_csv(spark: SparkSession, paths: list[str], schema: StructType,
                  base_path: str | None = None) -> DataFrame:
    """Read back per-lot CSV folders.

    ``schema`` lists the file columns, then the folder-name columns
    (``lot_id``, and those above it up to ``base_path`` when given).
    """
    if not paths:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).options(**READ_OPTIONS)
    if base_path:
        reader = reader.option("basePath", base_path)
    return _unmarked(reader.csv(paths))
