"""Choosing the documents of a corpus that look most like a target collection.

Texts are reduced to hashed runs of words.  How much more frequent a bucket is in the
target than in the corpus gives its gain, and a document's weight is its mean gain.
Adding Gumbel noise to the weights and taking the highest sums draws documents without
replacement, in proportion to the exponential of their weights.

Corpora repeat many lines.  To count a corpus, texts are cut at line ends, every distinct
line is reduced to its features once, and the counts are multiplied by how often the line
occurs.  Runs that cross a line end belong to no line and are counted text by text.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import partial
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from etoile.llm.workspace import Workspace

#: Buckets that runs of words are hashed into.
BUCKETS = 10_000
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Gains, weights and noise are whole thousandths.
UNIT = 1000

# A-Z become a-z; ASCII other than digits and letters becomes a space. Bytes of other characters belong to words.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if chr(b).isalnum() and b < 128 or b >= 128 else 32 for b in range(256))


def words(text: str) -> list[bytes]:
    """The words of a text in order, as UTF-8 with A-Z in lower case."""
    return text.encode().translate(_FOLD).split()


def _runs(found: list[bytes], longest: int) -> Iterator[bytes]:
    """All runs of 1 to ``longest`` consecutive words."""
    yield from found
    for n in range(2, longest + 1):
        yield from map(b" ".join, zip(*(found[k:] for k in range(n))))


def _crossing_runs(text: str, longest: int) -> Iterator[bytes]:
    """The runs of words of a text that do not lie within one of its lines."""
    found, ends = [], []
    for line in text.split("\n"):
        found += words(line)
        ends.append(len(found))
    for n in range(2, longest + 1):
        starts = {start for end in set(ends[:-1]) for start in range(max(end - n + 1, 0), min(end, len(found) - n + 1))}
        yield from (b" ".join(found[start:start + n]) for start in starts)


def _bucket_counts(batches: Iterator[pa.RecordBatch], longest: int, buckets: int, crossing: bool) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for batch in batches:
        for text, times in zip(batch["text"], batch["times"].to_pylist()):
            runs = _crossing_runs(text.as_py(), longest) if crossing else _runs(words(text.as_py()), longest)
            for run, n in Counter(runs).items():
                counts[crc32(run) % buckets] += n * times
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])


def feature_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of words in ``texts(text)`` fall into each bucket, repeats counted."""
    texts = texts.where("text is not null")
    lines = texts.select(F.explode(F.split("text", "\n")).alias("text")).groupBy("text").agg(F.count("*").alias("times"))
    count = partial(_bucket_counts, longest=longest, buckets=buckets)
    found = lines.mapInArrow(partial(count, crossing=False), "bucket long, n long")
    if longest > 1:
        found = found.union(texts.select("text", F.lit(1).cast("long").alias("times")).mapInArrow(partial(count, crossing=True), "bucket long, n long"))
    total = np.zeros(buckets, np.int64)
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # one row per bucket at most
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> list[int]:
    """Per bucket, how much more frequent it is in the target, as a logarithm in thousandths; one is added to every count."""
    s, t, buckets = int(corpus.sum()), int(target.sum()), len(corpus)
    return [math.floor(UNIT * math.log((b + 1) * (s + buckets) / ((a + 1) * (t + buckets)))) for a, b in zip(corpus.tolist(), target.tolist())]


def _weigh(batches: Iterator[pa.RecordBatch], gains, longest: int) -> Iterator[pa.RecordBatch]:
    gains = gains.value
    for batch in batches:
        rows = []
        if not len(batch):
            continue
        for text in batch["text"]:
            found = words(text.as_py() or "")
            runs = Counter(_runs(found, longest))
            n = runs.total()
            rows.append((len(found), n, sum(gains[crc32(run) % len(gains)] * times for run, times in runs.items()) // max(n, 1)))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, zip(*rows))], ["doc_id", "n_words", "n_features", "weight"])


def draw_like_target(spark: SparkSession, documents: DataFrame, target: DataFrame, percent: int = 10, seed: int = 2024,
                     longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents with at least LEAST_WORDS words, those like ``target(text)`` more often.

    Returns every row of ``documents(doc_id, text)``: doc_id, n_features, weight, score, rank.
    ``n_features`` counts its runs of 1 to ``longest`` words, ``weight`` is their mean gain, rounded
    down (0 without words), and ``score`` the weight plus noise that depends on ``seed`` and doc_id
    alone.  ``rank`` numbers the drawn documents from 1 by falling score and then by doc_id; it is null
    for all others.  A null text has no words.  Rows that repeat a doc_id are drawn one by one, and a
    missing doc_id, which gets the noise of an empty one, comes last among equals.  Other columns are ignored.
    """
    gains = bucket_gains(feature_counts(documents, longest, buckets), feature_counts(target, longest, buckets))
    weighed = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_weigh, gains=spark.sparkContext.broadcast(gains), longest=longest), "doc_id long, n_words long, n_features long, weight long")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / F.lit(float(1 << 32))
    scored = Workspace(spark, "target-sampling").store("scored", weighed.withColumn(
        "score", F.col("weight") + F.floor(F.lit(-float(UNIT)) * F.log(-F.log(chance)))))

    # Scores are whole numbers of a limited range, so how many documents have each one is a small
    # table; it says which scores are drawn and how many documents come before each.
    able = F.col("n_words") >= LEAST_WORDS
    scores = sorted(((r["score"], r["count"]) for r in scored.where(able).groupBy("score").count().collect()), reverse=True)
    drawn, before, starts = sum(n for _, n in scores) * percent // 100, 0, []
    for score, n in scores:
        if before >= drawn:
            break
        starts.append((score, before))
        before += n
    starts = spark.createDataFrame(starts, "score long, before long")
    place = F.row_number().over(Window.partitionBy("score").orderBy(F.col("doc_id").asc_nulls_last()))
    columns = ["doc_id", "n_features", "weight", "score"]
    marked = scored.join(F.broadcast(starts), "score", "left").withColumn("before", F.when(able, F.col("before")))
    rank = F.col("before") + place
    return marked.where("before is not null").select(*columns, rank.alias("rank")).withColumn(
        "rank", F.when(F.col("rank") <= drawn, F.col("rank"))).union(
        marked.where("before is null").select(*columns, F.lit(None).cast("long")))
