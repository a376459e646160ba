"""Grouping the spellings of a word: rare words that are one edit away from a far more frequent one.

Words one edit apart share most of their letter sequences, so an index of these finds the
pairs.  Sequences of one fixed length make very uneven lists.  Here their length varies:

1. *Dictionary.*  Sequences of letters that are frequent in the vocabulary are collected,
   one length after another; only frequent ones are extended.
2. *Decomposition.*  From each place in a word runs the shortest sequence that is not
   frequent, up to a limit; those that lie within another one are dropped.
3. *Bound.*  An edit touches the sequences that hold its place and at most the one after
   it.  If it can touch k of a word's sequences, both words of a pair have their first
   common one, in an order with the rarest first, among their first k + 1.  Only those go
   into the index.
4. One edit leaves one half of a word as it is, so each list is split by the first and by the
   last half of its words.  Most words that meet in such a part differ at several places.  The
   other half is cut again, and only words that also agree before or after that cut are
   compared in full.

The limit is below half the word's length, so that no edit touches all sequences and no
pair is lost.  Words of two lengths are decomposed with the limit of the shorter.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from etoile.llm.workspace import Workspace

#: Shorter words are left out: too many of them differ by one letter.
LEAST_LENGTH = 7
#: Words seen less often are left out.
LEAST_OCCURRENCES = 2
#: How many times more frequent a word must be than its variant.
DOMINANCE = 10
#: A letter sequence is frequent if it makes up more than this share of all of its length, which
#: bounds how many there are: 20,000 of each length.
FREQUENT_SHARE = 5e-5
LONGEST_SEQUENCE = 8


def frequent_sequences(work: Workspace, vocabulary: DataFrame) -> dict[str, int]:
    """How many words' places have each frequent sequence of 2 to LONGEST_SEQUENCE - 1 letters."""
    found: dict[str, int] = {}
    places = vocabulary.agg(F.sum(F.length("word") - 1)).first()[0] or 0
    shorter = None
    for length in range(2, LONGEST_SEQUENCE):
        at = F.sequence(F.lit(1), F.length("word") - (length - 1))
        parts = vocabulary.where(F.length("word") >= length).select(
            F.explode(F.transform(at, lambda i: F.substring("word", i, F.lit(length)))).alias("part"))
        if shorter is not None:
            parts = parts.withColumn("start", F.substring("part", 1, length - 1)).join(F.broadcast(shorter), "start", "left_semi")
        level = [tuple(r) for r in parts.groupBy("part").count().where(F.col("count") > places * FREQUENT_SHARE).collect()]
        if not level:
            break
        found.update(level)
        shorter = work.spark.createDataFrame([(part,) for part, _ in level], "start string")
    return found


def decompose(word: str, frequent: dict[str, int], longest: int) -> list[tuple[int, int]]:
    """The (start, end) of each sequence of a word, by start; none lies within another."""
    found, reached = [], 0
    for start in range(len(word) - 1):
        end = start + 2
        while end < len(word) and end - start < longest and word[start:end] in frequent:
            end += 1
        if end > reached:
            found.append((start, end))
            reached = end
    return found


def touched(parts: list[tuple[int, int]], length: int) -> int:
    """The most sequences that one inserted, deleted or replaced letter can change."""
    change = [0] * (length + 2)  # how the number changes from one place of the edit to the next
    for start, end in parts:
        change[max(start - 1, 0)] += 1
        change[end] -= 1
    most = now = 0
    for step in change:
        now += step
        most = max(most, now)
    return most


def _entries(word: str, frequent: dict[str, int], shorter: int) -> list[str]:
    """The sequences that index a word among words of ``shorter`` letters or one more."""
    parts = decompose(word, frequent, min((shorter - 1) // 2, LONGEST_SEQUENCE))
    rarest = sorted((frequent.get(word[a:b], 0), word[a:b], a) for a, b in parts)
    return [part for _, part, _ in rarest[:touched(parts, len(word)) + 1]]


def _index(batches: Iterator[pa.RecordBatch], frequent) -> Iterator[pa.RecordBatch]:
    frequent = frequent.value
    for batch in batches:
        rows = []
        for word in batch["word"].to_pylist():
            n = len(word)
            rows += [(word, False, n, part) for part in _entries(word, frequent, n)]
            if n > LEAST_LENGTH:  # to meet the words with one letter less
                rows += [(word, True, n - 1, part) for part in _entries(word, frequent, n - 1)]
        if rows:
            yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows))], ["word", "longer", "length", "part"])


def _short_hash(text: str) -> Column:
    return F.expr(f"cast(hash({text}) & 32767 as smallint)")


def index_words(work: Workspace, vocabulary: DataFrame) -> DataFrame:
    """The stored index: words one edit apart share a ``key`` and what lies ``before`` or ``after`` its cut."""
    frequent = work.spark.sparkContext.broadcast(frequent_sequences(work, vocabulary))
    halves = F.expr("""array(struct('first' side, left(word, length div 2) half, length * 3 div 4 cut),
                             struct('last' side, right(word, length - length div 2) half, length div 4 cut))""")
    index = work.store("index", (
        vocabulary.select("word").mapInArrow(partial(_index, frequent=frequent), "word string, longer boolean, length long, part string")
        .select("length", "part", "word", "longer", F.inline(halves))
        .select(F.xxhash64("length", "part", "side", "half").alias("key"), "word", "longer",
                _short_hash("left(word, cut)").alias("before"), _short_hash("right(word, length - cut)").alias("after"))))
    frequent.destroy()
    return index


def candidates(index: DataFrame) -> DataFrame:
    """(word, near) for the words to compare in full; a pair may occur repeatedly."""
    one = index.where("not longer").drop("longer")
    other = index.select("key", F.col("word").alias("near"), "longer", F.col("before").alias("near_before"), F.col("after").alias("near_after"))
    # Numbers are compared first: far more pairs meet here than are near.
    agree = (F.col("before") == F.col("near_before")) | (F.col("after") == F.col("near_after"))
    return one.join(other, "key").where(agree & (F.col("longer") | (F.col("word") < F.col("near")))).select("word", "near")


def near_words(work: Workspace, vocabulary: DataFrame) -> DataFrame:
    """(word, near) in both directions for all words of ``vocabulary(word)`` that are one edit apart."""
    pairs = work.store("pairs", (
        candidates(index_words(work, vocabulary)).where(F.levenshtein("word", "near", 1) == 1).distinct()))
    return pairs.union(pairs.select("near", "word"))


def spelling_variants(spark: SparkSession, words: DataFrame) -> DataFrame:
    """The words of ``words(word)``, one row per occurrence, each with the word that it is a variant of.

    Only words of at least LEAST_LENGTH code points and LEAST_OCCURRENCES rows are returned and
    compared; nulls and other columns are ignored.  Words are near if one inserted, deleted or
    replaced code point turns one into the other.  Returns one row per word:

    - ``form``: its most frequent near word (of equals the first in code-point order), if that is
      at least DOMINANCE times as frequent; else null
    - ``root``: where following the forms ends, the word itself if it has none
    - ``n``, ``n_near``, ``form_n``: occurrences of the word, its near words, occurrences of the form
    """
    work = Workspace(spark, "spelling-variants")
    vocabulary = work.store("vocabulary", (
        words.where(F.length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_OCCURRENCES)))
    near = near_words(work, vocabulary).join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    strong = -F.col("best.col1") >= DOMINANCE * F.col("n")
    found = work.store("forms", vocabulary.join(best, "word", "left").select(
        "word", F.when(strong, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(strong, -F.col("best.col1")).alias("form_n")))

    # Each form is DOMINANCE times as frequent as its variant, which bounds the length of a chain; every round doubles the steps taken.
    root = work.store("steps-1", found.where("form is not null").select("word", F.col("form").alias("root")))
    steps = math.log(found.agg(F.max("n")).first()[0] or 1, DOMINANCE) + 1
    for k in range(math.ceil(math.log2(steps))):
        onward = root.select(F.col("word").alias("root"), F.col("root").alias("next"))
        root = work.store(f"steps-{2 << k}", root.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return found.join(root, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
