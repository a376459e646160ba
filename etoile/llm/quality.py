"""Text quality by learned embeddings of words and letter sequences.

A text's features are its words, its pairs of words and its sequences of three and
five bytes, hashed into one table of vectors.  The mean of their vectors goes
through a softmax over the two classes.  Because the mean comes first, a trained
model folds into one number per feature, and scoring a text is averaging these.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from etoile.llm.shingles import mix, text_slices, word_hashes

#: Labelled documents that a model is fitted on; taken in the order of a hash of doc_id.
SAMPLE_DOCUMENTS = 3000
BUCKET_BITS = 18
DIMENSIONS = 8
EPOCHS = 6
LEARNING_RATE = 0.5
#: Vectors learn faster than the output layer, as each has only a small part in a text's mean.
VECTOR_RATE = 200.0

_BUCKETS = 1 << BUCKET_BITS
_DOWN = np.uint64(64 - BUCKET_BITS)
_REPEATED = np.uint64(1)


def _features(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Kinds of features of all rows: table positions, and the rows' offsets into them."""
    words, rows = word_hashes(data, offsets)
    yield (words >> _DOWN).astype(np.int64), rows
    pairs = np.full(len(words), _REPEATED)  # a word that is said again counts alike, whatever the word
    pairs[1:] = np.where(words[1:] == words[:-1], _REPEATED, mix(words[1:] + words[:-1] * np.uint64(3)))
    yield (pairs * np.uint64(0x9E3779B97F4A7C15) >> _DOWN).astype(np.int64), rows
    wide = np.zeros(len(data) + 4, np.uint64)
    wide[:len(data)] = data
    codes = wide[:len(data)]
    for k in range(1, 5):
        codes = codes << np.uint64(8) | wide[k:len(data) + k]
        if k in (2, 4):
            yield (codes * np.uint64(0xC2B2AE3D27D4EB4F + 2 * k) >> _DOWN).astype(np.int64), offsets


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stochastic gradient descent over the sample; yields one number per feature, and the bias."""
    examples = []
    for batch in batches:
        quality = batch["quality"].to_pylist()
        for at, data, offsets in text_slices(batch["text"]):
            kinds = list(_features(data, offsets))
            for i in range(len(offsets) - 1):
                found, counts = np.unique(np.concatenate([f[r[i]:r[i + 1]] for f, r in kinds]), return_counts=True)
                if len(found):
                    examples.append((found, (counts / counts.sum()).astype(np.float32), int(quality[at + i])))
    if not examples:
        return
    random = np.random.default_rng(7)
    vectors = random.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (_BUCKETS, DIMENSIONS)).astype(np.float32)
    output = random.uniform(-1, 1, (2, DIMENSIONS)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    for epoch in range(EPOCHS):
        rate = LEARNING_RATE * (1 - epoch / EPOCHS)
        for i in random.permutation(len(examples)):
            found, weights, label = examples[i]
            mean = weights @ vectors[found]
            logits = output @ mean + bias
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            vectors[found] -= (VECTOR_RATE * rate * weights)[:, None] * (error @ output)
            output -= rate * np.outer(error, mean)
            bias -= rate * error
    folded = np.append(vectors @ (output[1] - output[0]), bias[1] - bias[0])
    yield pa.RecordBatch.from_arrays([pa.array([folded.astype("<f4").tobytes()], pa.binary())], ["weights"])


def train_quality_model(documents: DataFrame, labels: DataFrame, usable: Callable[[str], Column]) -> np.ndarray | None:
    """Fit on at most SAMPLE_DOCUMENTS texts with a label of 0 or 1 whose doc_id is ``usable``; None without any."""
    chosen = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & usable("doc_id")).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS))
    fitted = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .repartition(1).sortWithinPartitions("doc_id").select("text", "quality").mapInArrow(_train, "weights binary").collect())
    return np.frombuffer(fitted[0]["weights"], "<f4") if fitted else None


def _score(batches: Iterator[pa.RecordBatch], weights) -> Iterator[pa.RecordBatch]:
    weights = weights.value
    for batch in batches:
        for at, data, offsets in text_slices(batch["text"]):
            total, number = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
            for found, rows in _features(data, offsets):
                sums = np.concatenate([[0], np.cumsum(weights[found], dtype=np.float64)])
                total += sums[rows[1:]] - sums[rows[:-1]]
                number += np.diff(rows)
            score = 1 / (1 + np.exp(-(total / np.maximum(number, 1) + weights[-1])))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, len(score)), pa.array(score)], ["doc_id", "score"])


def score_quality(spark: SparkSession, documents: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """How likely each text of ``documents(doc_id, text)`` is of good quality: doc_id, score from 0 to 1.

    A null or empty text scores as the training labels do on average; without a model
    every score is 0.5.  Every row gets a result; other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    if weights is None:
        return texts.select("doc_id", F.lit(0.5).alias("score"))
    return texts.mapInArrow(partial(_score, weights=spark.sparkContext.broadcast(weights)), "doc_id long, score double")
