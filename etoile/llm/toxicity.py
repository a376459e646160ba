"""Toxic documents, and the sentences that make them so, learned from labels of whole documents.

This is multiple-instance learning: a document is a set of sentences, and it is toxic
if at least one of them is.  Each sentence gets a probability from its words and word
stems; the document's is that of a noisy or, 1 - (1 - p1)(1 - p2)...  Training passes
the error of that combined probability back to the sentences, so a model fitted on
document labels can point at the offending sentences.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from etoile.llm.shingles import hash_spans, text_segments

#: Labelled documents that a model is fitted on; taken in the order of a hash of doc_id.
SAMPLE_DOCUMENTS = 6000
#: Longer texts (in characters) are left out of the fit, which holds its whole sample in memory.
LONGEST_SAMPLE = 200_000
BUCKET_BITS = 20
EPOCHS = 12
LEARNING_RATE = 1.0
#: Weights are pulled to zero this strongly, so that only words and stems that keep proving toxic have a say.
SPARSITY = 0.01
#: Words and stems in fewer documents of the sample have no say: they would only explain the documents they are from.
LEAST_DOCUMENTS = 8
#: A missed toxic document counts as much as this many clean ones taken for toxic.
TOXIC_WEIGHT = 3
#: Lengths in bytes of the word beginnings that count as stems.
STEMS = (4, 5, 6, 7)
#: A mark ends a sentence only if it has this many words; shorter ones join the next.
LEAST_WORDS = 5
#: How many sentences before and after one bear on it, and the weight of their words against its own.
NEIGHBOURS = 8
CONTEXT = 0.5
#: Sentences from this probability on are reported as offending, if their own words bring this share of the evidence it takes.
OFFENDING = 0.5
OWN_SHARE = 0.3

_DOWN = np.uint64(64 - BUCKET_BITS)
_END = np.zeros(256, bool)
_END[list(b".!?\n")] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(0x80, 0x100)]] = True


def _lower(data: np.ndarray) -> np.ndarray:
    """Small letters for the capitals of Latin-1, which follow a byte 0xC3; A-Z is lowered by the hash."""
    out = data.copy()
    capital = np.zeros(len(data), bool)
    capital[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97)
    out[capital] += 0x20
    return out


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of letters start and end; no run crosses rows."""
    inside = _LETTER[data]
    first, last = inside.copy(), inside.copy()
    breaks = offsets[1:-1][(offsets[1:-1] > 0) & (offsets[1:-1] < len(data))]
    first[1:] &= ~inside[:-1]
    first[breaks] = inside[breaks]
    last[:-1] &= ~inside[1:]
    last[breaks - 1] = inside[breaks - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def _sentences(data: np.ndarray, starts: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The first word of each sentence; ``rows`` are the texts' offsets into the words."""
    ends = np.concatenate([[0], np.cumsum(_END[data])])
    marks = np.flatnonzero(ends[starts[1:]] > ends[starts[:-1]]) + 1
    firsts, at, texts = [], -LEAST_WORDS, np.unique(rows[:-1][np.diff(rows) > 0])
    new_text = set(texts.tolist())
    for word in np.union1d(marks, texts).tolist():
        if word - at >= LEAST_WORDS or word in new_text:
            firsts.append(word)
            at = word
    return np.array(firsts, np.int64)


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct (sentence, table position) pairs, each sentence's row, and where sentences start and end in bytes."""
    starts, ends = _words(data, offsets)
    if not len(starts):
        return (np.empty(0, np.int64),) * 5
    rows = np.searchsorted(starts, offsets)
    firsts = _sentences(data, starts, rows)
    sentence = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, len(starts))))
    text = _lower(data)
    kinds = [hash_spans(text, starts, ends)]
    owners = [sentence]
    for k in STEMS:
        long = ends - starts > k
        kinds.append(hash_spans(text, starts[long], starts[long] + k) * np.uint64(0x9E3779B97F4A7C15))
        owners.append(sentence[long])
    pairs = np.unique(np.concatenate(owners) << BUCKET_BITS | (np.concatenate(kinds) >> _DOWN).astype(np.int64))
    row = np.searchsorted(rows, firsts, "right") - 1
    return pairs >> BUCKET_BITS, pairs & ((1 << BUCKET_BITS) - 1), row, starts[firsts], ends[np.append(firsts[1:], len(starts)) - 1]


def _with_context(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Each sentence's value plus a share of its neighbours'; ``first`` and ``last`` bound its text."""
    sums = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
    here = np.arange(len(values))
    around = sums[np.minimum(here + NEIGHBOURS + 1, last)] - sums[np.maximum(here - NEIGHBOURS, first)]
    return values + CONTEXT * (around - values)


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stochastic gradient descent over the sample; yields one number per feature, and the bias."""
    examples = []
    for batch in batches:
        toxic = batch["toxic"].to_pylist()
        for rows, _, data, offsets in text_segments(batch["text"]):
            sentence, feature, row, *_ = _features(data, offsets)
            bounds = np.searchsorted(row, np.arange(len(offsets)))
            cuts = np.searchsorted(sentence, bounds)
            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                if b > a:
                    examples.append((sentence[a:b] - bounds[i], feature[a:b].astype(np.int32), bounds[i + 1] - bounds[i], int(toxic[rows[i]])))
    if not examples:
        return
    known = np.zeros(1 << BUCKET_BITS, np.int32)
    for _, feature, *_ in examples:
        known[np.unique(feature)] += 1
    known = known >= LEAST_DOCUMENTS
    examples = [(sentence[known[feature]], feature[known[feature]], number, label) for sentence, feature, number, label in examples]
    weights = np.zeros(1 << BUCKET_BITS, np.float32)
    seen = np.full(1 << BUCKET_BITS, 10.0, np.float32)  # squared errors so far: rare words keep learning while common ones settle
    bias, random = -5.0, np.random.default_rng(7)
    for epoch in range(EPOCHS):
        rate = LEARNING_RATE * (1 - epoch / EPOCHS)
        for i in random.permutation(len(examples)):
            sentence, feature, number, label = examples[i]
            scores = _with_context(np.bincount(sentence, weights[feature], number), 0, number) + bias
            clean = np.logaddexp(0, scores).sum()  # minus the logarithm of "no sentence is toxic"
            error = 1 / (1 + np.exp(-scores))
            if label:
                error *= -TOXIC_WEIGHT / np.expm1(min(clean, 500))
            step = _with_context(error, 0, number)[sentence]
            seen[feature] += step * step
            pace = rate / np.sqrt(seen[feature])
            moved = weights[feature] - pace * step
            weights[feature] = np.sign(moved) * np.maximum(np.abs(moved) - SPARSITY * pace, 0)
            bias -= 0.01 * rate * error.sum()
    yield pa.RecordBatch.from_arrays([pa.array([np.append(weights, bias).astype("<f4").tobytes()], pa.binary())], ["weights"])


def train_toxicity_model(documents: DataFrame, labels: DataFrame, usable: Callable[[str], Column]) -> np.ndarray | None:
    """Fit on at most SAMPLE_DOCUMENTS texts with a label of 0 or 1 whose doc_id is ``usable``; None without any.

    ``labels`` has doc_id and toxic.  A document whose id repeats in either table counts
    each time; texts of more than LONGEST_SAMPLE characters are not fitted on.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & usable("doc_id")).select("doc_id", "toxic")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS))
    texts = documents.where(F.length("text") <= LONGEST_SAMPLE).select("doc_id", "text")
    fitted = (texts.join(F.broadcast(chosen), "doc_id").repartition(1).sortWithinPartitions("doc_id", "text", "toxic")
              .select("text", "toxic").mapInArrow(_train, "weights binary").collect())
    return np.frombuffer(fitted[0]["weights"], "<f4") if fitted else None


def _score(batches: Iterator[pa.RecordBatch], weights) -> Iterator[pa.RecordBatch]:
    weights = weights.value
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
    for batch in batches:
        clean, found = np.zeros(len(batch)), [[] for _ in range(len(batch))]
        passed = np.zeros(len(batch), np.int64)  # characters of each text before the segment at hand
        for rows, data, offsets in ((r, d, o) for r, _, d, o in text_segments(batch["text"])):
            sentence, feature, row, start, end = _features(data, offsets)
            bounds = np.searchsorted(row, np.arange(len(offsets)))
            evidence = np.bincount(sentence, weights[feature], len(row))
            scores = _with_context(evidence, bounds[row], bounds[row + 1]) + weights[-1]
            clean += np.bincount(rows[row], np.logaddexp(0, scores), len(batch))
            characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            origin = passed[rows] - characters[offsets[:-1]]
            chance = 1 / (1 + np.exp(-scores))
            for i in np.flatnonzero((chance >= OFFENDING) & (evidence >= -OWN_SHARE * weights[-1])).tolist():
                shift = origin[row[i]]
                found[rows[row[i]]].append({"start": characters[start[i]] + shift, "end": characters[end[i]] + shift, "score": chance[i]})
            passed[rows] += np.diff(characters[offsets])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(-np.expm1(-clean)), pa.array(found, pa.list_(span))], ["doc_id", "score", "sentences"])


def score_toxicity(spark: SparkSession, documents: DataFrame, weights: np.ndarray | None) -> DataFrame:
    """How likely each text of ``documents(doc_id, text)`` is toxic, and where: doc_id, score, sentences.

    ``score`` runs from 0 to 1.  ``sentences`` lists the offending ones as (start, end, score)
    with positions in code points, the end exclusive; a document can score high on many
    doubtful sentences and have none.  A text that is null or has no letter scores 0;
    without a model every text does.  Every row gets a result, also where a doc_id is null
    or repeats; other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    spans = "array<struct<start long, end long, score double>>"
    if weights is None:
        return texts.select("doc_id", F.lit(0.0).alias("score"), F.expr(f"cast(array() as {spans})").alias("sentences"))
    return texts.mapInArrow(partial(_score, weights=spark.sparkContext.broadcast(weights)), f"doc_id long, score double, sentences {spans}")
