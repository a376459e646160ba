"""The corpus jobs as queries: each takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from etoile.llm.embedding_duplicates import near_duplicate_embeddings
from etoile.llm.exact_duplicates import exact_duplicates
from etoile.llm.language_id import identify_languages, train_language_model
from etoile.llm.line_boilerplate import remove_boilerplate
from etoile.llm.near_duplicates import near_duplicates
from etoile.llm.packing import pack, token_pieces
from etoile.llm.quality import score_quality, train_quality_model
from etoile.llm.secrets import KINDS, scan_secrets
from etoile.llm.segmentation import decode, encode_sampled
from etoile.llm.target_sampling import draw_like_target
from etoile.llm.toxicity import score_toxicity, train_toxicity_model


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def word_tokenizer() -> str:
    """The tokenizer file that packing uses; TOKENIZER_DIR names its folder on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fold(doc_id: str, folds: int) -> Column:
    """The part of the corpus a document belongs to, for holding documents out of training."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with its group of near-duplicates."""
    return near_duplicates(spark, documents(spark, folder)).drop("text_hash")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document with the one that stays for its text."""
    return exact_duplicates(spark, documents(spark, folder)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each piece of a document with its place in a token sequence and a checksum of its ids."""
    pieces = token_pieces(documents(spark, folder), word_tokenizer())
    return pack(spark, pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


#: Texts scored below this count as low quality.
GOOD_QUALITY = 0.3


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, learned from the labels outside fold 0 of 5."""
    docs = documents(spark, folder)
    model = train_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"), lambda c: fold(c, 5) != 0)
    return score_quality(spark, docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language and passages, learned from the documents outside fold 2 of 4."""
    docs = documents(spark, folder)
    model = train_language_model(spark, docs, lambda c: fold(c, 4) != 2)
    return identify_languages(spark, docs, model).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "spans")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's secrets: counts per pattern, a digest of the patterns' spans, and all spans."""
    def listed(secrets: str) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    found = scan_secrets(documents(spark, folder)).withColumn("base", F.filter("secrets", lambda s: s["kind"] != KINDS[-1]))
    return found.select(
        "doc_id",
        *map(number, KINDS[:-1]),
        F.sha2(listed("base"), 256).alias("base_sha256"), listed("secrets").alias("spans"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding with its number of near-duplicates and its group."""
    return near_duplicate_embeddings(spark, spark.read.parquet(f"{folder}/embeddings.parquet"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines that many sources share."""
    return remove_boilerplate(spark, documents(spark, folder), site="source")


def sampled_turn_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Three different segmentations of every conversation turn, and whether each decodes to the turn's text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    turns = spark.read.parquet(f"{folder}/conversations.parquet")
    return decode(encode_sampled(turns, ["conv_id", "turn"], model), model).select(
        "conv_id", "turn", "sample", "ids", "log_probability", "inclusion",
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


#: Texts scored from this on count as toxic.
TOXIC = 0.5


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity and its offending sentences, learned from the labels outside fold 0 of 5."""
    docs = documents(spark, folder)
    model = train_toxicity_model(docs, spark.read.parquet(f"{folder}/labels.parquet"), lambda c: fold(c, 5) != 0)
    return score_toxicity(spark, docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "sentences")


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much they resemble the benchmark texts."""
    return draw_like_target(spark, documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
