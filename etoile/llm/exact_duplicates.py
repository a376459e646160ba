"""Exact duplicate documents, found by a stream over keyed state that never expires.

The state is held on disk (RocksDB) and keeps, for each digest of a text, how
often the text was seen, the smallest doc_id that has it, and where that row lies
(file and row number).  Wherever a digest was seen more than once, the full
texts are compared as well.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from etoile.llm.workspace import Workspace, keep_keys

_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each partition is used once in a run, so its memory and local files are freed as soon as it is saved.
    "spark.sql.streaming.stateStore.unloadOnCommit": "true",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "200",
}


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _keep_state(spark: SparkSession, work: Workspace, prints: DataFrame) -> DataFrame:
    """Run all fingerprints through the state and return it: digest, keeper, group_size."""
    stream_session = spark.newSession()
    stream_session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    for key, value in _STATE.items():
        stream_session.conf.set(key, value)
    checkpoint = f"{work.path}/state"
    (stream_session.readStream.schema(prints.schema).parquet(f"{work.path}/fingerprints")
     .groupBy("digest").agg(F.min("row"), F.count("*"))
     .writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    state = stream_session.read.format("statestore").load(checkpoint).select(
        F.col("key.digest"), F.col("value.min").alias("keeper"), F.col("value.count").alias("group_size"))
    work.store("groups", state)
    return spark.read.schema(state.schema).parquet(f"{work.path}/groups")


def exact_duplicates(spark: SparkSession, documents: DataFrame,
                     digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Every document with the one that stays for its text.

    ``documents`` is read from Parquet and has doc_id and text; other columns are
    ignored.  Texts are equal when they differ only in the length and kind of
    white-space runs; null counts as empty.  The row with the smallest doc_id
    stays; a missing doc_id comes last, and of rows that repeat a doc_id the first
    in the files stays.

    Returns one row per document: doc_id, file and row_index (where it lies),
    keep_id, group_size, kept, digest.
    """
    work = Workspace(spark, "exact-duplicates")
    texts = documents.select(
        F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id",
                 F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row_index")).alias("row"),
        normalised(F.col("text")).alias("text")).withColumn("digest", digest(F.col("text")))
    prints = work.store("fingerprints", texts.drop("text"))
    groups = _keep_state(spark, work, prints)

    repeated = groups.where("group_size > 1").select("digest")
    hits = keep_keys(texts, repeated, "digest")
    differing = work.store("differing", (
        hits.groupBy("digest").agg(F.min("text").alias("first"), F.max("text").alias("last"))
        .where("first <> last").select("digest")))

    placed = prints.join(groups, "digest")
    if not differing.isEmpty():  # one digest for several texts: these rows are grouped by the texts themselves
        rows = texts.join(differing, "digest", "left_semi")
        by_text = rows.groupBy("digest", "text").agg(F.min("row").alias("keeper"), F.count("*").alias("group_size"))
        placed = placed.join(differing, "digest", "left_anti").unionByName(rows.join(by_text, ["digest", "text"]).drop("text"))
    return placed.select(
        "row.doc_id", "row.file", "row.row_index", F.col("keeper.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keeper")).alias("kept"), "digest")
