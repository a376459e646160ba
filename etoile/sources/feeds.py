"""Raw delivery feeds: read them as text, and check their columns before any load.

A feed is a table of text columns plus ``lot_id`` (the delivery stamp
``yyyyMMddHHmmss``, whose text order is time order) and ``recu_a`` (the same
instant as a timestamp).  Sales may also be delivered as CSV files, see
:mod:`etoile.sources.csv_files`.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from etoile.model import FEEDS, TableSpec


class MissingColumnsError(ValueError):
    """A feed lacks columns its load requires; raised before anything is written."""


def read_parquet_feeds(spark: SparkSession, folder: str,
                       names: tuple[str, ...] = tuple(FEEDS)) -> dict[str, DataFrame]:
    """The raw feeds stored as ``<folder>/<feed>.parquet``."""
    return {n: spark.read.parquet(f"{folder.rstrip('/')}/{n}.parquet") for n in names}


def missing_columns(spec: TableSpec, df: DataFrame) -> list[str]:
    """Required raw columns absent from a feed; names are case-sensitive."""
    present = set(df.columns)
    return [c for c in spec.raw_columns if c not in present]


def require_columns(feeds: Mapping[str, DataFrame]) -> None:
    """Fail, naming every missing column of every feed, when a feed cannot be loaded."""
    problems = {name: missing_columns(FEEDS[name], df) for name, df in feeds.items()}
    problems = {k: v for k, v in problems.items() if v}
    if problems:
        detail = "; ".join(f"{k}: {', '.join(v)}" for k, v in sorted(problems.items()))
        raise MissingColumnsError(f"missing required columns - {detail}")


SCHEMA_CHECK = StructType([
    StructField("flux", StringType()),
    StructField("manquantes", ArrayType(StringType())),
    StructField("supplementaires", ArrayType(StringType())),
    StructField("valide", BooleanType()),
])

def feed_schema_check(spark: SparkSession, feeds: Mapping[str, DataFrame]) -> DataFrame:
    """One row per feed: required columns it lacks, columns it has beyond them, and validity.

    Only column metadata is inspected; no data is read.  The delivery columns
    ``lot_id`` and ``recu_a`` count as columns beyond the required ones.
    """
    rows = []
    for name, df in sorted(feeds.items()):
        spec = FEEDS[name]
        missing = missing_columns(spec, df)
        extra = [c for c in df.columns if c not in spec.raw_columns]
        rows.append((name, missing, extra, not missing))
    return spark.createDataFrame(rows, SCHEMA_CHECK)
