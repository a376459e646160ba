"""From raw documents to packed token sequences, stage by stage.

Each stage takes all documents that the one before it kept and writes its result
as Parquet in the shared folder; the next stage reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from etoile.llm.exact_duplicates import exact_duplicates
from etoile.llm.language_id import fill_languages, has_letter, train_language_model
from etoile.llm.near_duplicates import near_duplicates
from etoile.llm.packing import pack, token_pieces
from etoile.llm.queries import word_tokenizer
from etoile.llm.secrets import redact_secrets
from etoile.llm.workspace import Workspace, small
from etoile.session import bound_batches


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if the documents have a column of that name."""
    taken = {column.lower() for column in docs.columns}
    while name in taken:
        name += "_"
    return name


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null or have no letter; fill in a missing ``lang`` and correct a clearly wrong one, if any document has one."""
    bound_batches(spark)
    written = docs.where(has_letter(F.col("text")))
    return fill_languages(spark, written, train_language_model(spark, written, lambda doc_id: F.lit(True)))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    place = unused_name(docs, "place")
    copies = Workspace(spark, "exact-copies").store("dropped", (
        exact_duplicates(spark, docs).where("not kept").select(F.struct("file", "row_index").alias(place))))
    here = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row_index"))
    return docs.withColumn(place, here).join(small(copies), place, "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    bound_batches(spark)
    text_hash = unused_name(docs, "text_hash")
    copies = Workspace(spark, "near-copies").store("dropped", (
        near_duplicates(spark, docs).where("not kept").select("doc_id", F.col("text_hash").alias(text_hash))))
    return docs.withColumn(text_hash, F.xxhash64("text")).join(small(copies), ["doc_id", text_hash], "left_anti").select(docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret in the texts; no document is dropped."""
    bound_batches(spark)
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of all documents, in pieces, with their places in the training sequences."""
    bound_batches(spark)
    pieces = Workspace(spark, "token-pieces").store("pieces", (
        token_pieces(docs, word_tokenizer()).withColumn("piece_id", F.monotonically_increasing_id())))
    return pack(spark, pieces.drop("ids")).join(pieces.select("piece_id", "ids"), "piece_id").drop("piece_id")


STAGES = [
    ("language_id", identify_language),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("secret_scan", remove_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder; returns the packed pieces."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = work.store(name, stage(spark, docs, sf_dir))
    return docs
