"""Packing documents into token sequences of a fixed length, planned on a histogram of lengths.

1. Every document becomes token ids and one separator, cut into pieces where it
   is longer than a sequence.
2. How many pieces there are of each length is all that planning needs: best fit,
   longest first, runs over these counts.  The plan is a table of runs of slots,
   whose size depends on the sequence length and not on the corpus.
3. Pieces of one length are numbered, and each takes the slot of its number.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from etoile.llm.shingles import hash_spans, text_slices, word_bounds
from etoile.llm.workspace import Workspace

SEQUENCE_LENGTH = 2048
SEPARATOR_ID = 0
#: Pieces of one length that one task numbers.
NUMBERED_AT_ONCE = 1_000_000
#: Distinct words whose ids a Python worker remembers.
KNOWN_WORDS = 300_000

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = True
_MARK = np.zeros(256, bool)
_MARK[list(b"!\"#$%&()*+,-./:;=?@[\\]^_`{}~")] = True


class WordTokenizer:
    """Token ids of texts for a tokenizer that splits at white space and folds case.

    Such a tokenizer gives a word the same ids wherever it stands, so each distinct
    word is encoded once.  A word is also cut between a letter and a mark, where
    the tokenizer's own pattern cuts.  Texts that hold ``<|``, which may begin a
    special token, are encoded as a whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.letters = Tokenizer.from_file(path)  # for lower-case ASCII letters, which need no normalising or splitting
        self.letters.normalizer = None
        from tokenizers import pre_tokenizers

        self.letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids, self.starts = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, hashes: list[int], words: list[str]) -> None:
        plain = [w.isascii() and w.isalpha() for w in words]
        found: list[list[int]] = [[]] * len(words)
        for tokenizer, kind in ((self.letters, True), (self.tokenizer, False)):
            chosen = [i for i, p in enumerate(plain) if p is kind]
            encoded = tokenizer.encode_batch_fast([words[i].lower() if kind else words[i] for i in chosen], add_special_tokens=False)
            for i, e in zip(chosen, encoded):
                found[i] = e.ids
        first = len(self.starts) - 1
        self.known.update(zip(hashes, range(first, first + len(words))))
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(lengths)])
        self.ids = np.concatenate([self.ids, np.fromiter((x for ids in found for x in ids), np.uint32, int(lengths.sum()))])

    def words(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all rows with a separator after each row, and the rows' offsets into them."""
        rows = len(offsets) - 1
        cuts = np.zeros(len(data), bool)
        cuts[1:] = (_LETTER[data[:-1]] & _MARK[data[1:]]) | (_MARK[data[:-1]] & _LETTER[data[1:]])
        starts, ends = word_bounds(data, offsets, cuts)
        hashes, first, word = np.unique(hash_spans(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > KNOWN_WORDS:
            self._forget()
        listed = hashes.tolist()
        new = [i for i, h in enumerate(listed) if h not in self.known]
        text = data.tobytes()
        spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
        self._learn([listed[i] for i in new], [text[a:b].decode() for a, b in spans])
        place = np.fromiter((self.known[h] for h in listed), np.int64, len(listed))[word]
        # A separator counts as one more word after the words of its row.
        after = np.searchsorted(starts, offsets[1:])
        lengths = np.insert(self.starts[place + 1] - self.starts[place], after, 1)
        begins = np.concatenate([[0], np.cumsum(lengths)])
        separators = after + np.arange(rows)
        source = np.repeat(np.insert(self.starts[place], after, 0) - begins[:-1], lengths)
        ids = self.ids[np.minimum(source + np.arange(begins[-1]), max(len(self.ids) - 1, 0))] if len(self.ids) else np.zeros(begins[-1], np.uint32)
        ids[begins[separators]] = SEPARATOR_ID
        return ids, np.concatenate([[0], begins[separators + 1]])

    def texts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for texts encoded as a whole."""
        found = [[*e.ids, SEPARATOR_ID] for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return (np.array([x for ids in found for x in ids], np.uint32),
                np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int64))


def _cut(doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray, length: int) -> pa.RecordBatch:
    """Pieces of at most ``length`` ids; ids are written as little-endian 32-bit integers."""
    sizes = np.diff(offsets)
    pieces = -(-sizes // length)
    row = np.repeat(np.arange(len(sizes)), pieces)
    piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    begin = piece * length
    lengths = np.minimum(sizes[row] - begin, length)
    bounds = np.concatenate([[0], np.cumsum(lengths)]) * 4
    packed = pa.Array.from_buffers(pa.large_binary(), len(row), [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(ids.astype("<u4"))])
    return pa.RecordBatch.from_arrays(
        [doc_ids.take(pa.array(row)), pa.array(piece.astype(np.int32)), pa.array(begin), pa.array(lengths), packed.cast(pa.binary())],
        ["doc_id", "piece", "start", "length", "ids"])


def _pieces(batches: Iterator[pa.RecordBatch], path: str, length: int) -> Iterator[pa.RecordBatch]:
    tokenizer = WordTokenizer(path)  # for this partition alone: workers live on, and its words take much memory
    for batch in batches:
        whole = pc.fill_null(pc.match_substring(batch["text"], "<|"), False)
        special = batch.filter(whole)
        if len(special):
            yield _cut(special["doc_id"], *tokenizer.texts(special["text"].to_pylist()), length)
        batch = batch.filter(pc.invert(whole))
        for first, data, offsets in text_slices(batch["text"]):
            yield _cut(batch["doc_id"].slice(first, len(offsets) - 1), *tokenizer.words(data, offsets), length)


def token_pieces(documents: DataFrame, tokenizer: str, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Token ids of ``documents(doc_id, text)`` in pieces of at most ``length``.

    ``tokenizer`` is the path of a tokenizer file on every executor.  Each text's ids
    end with a separator, so that an empty or null text has one id.  Returns doc_id,
    piece (from 0), start (its document's ids before it), length, and ids (binary,
    little-endian unsigned 32-bit).
    """
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_pieces, path=tokenizer, length=length),
        "doc_id long, piece int, start long, length long, ids binary")


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best fit, longest first, over the number of pieces of each length.

    Returns runs (length, first_number, count, sequence_id, per_sequence, offset): the
    pieces of that length numbered from first_number fill sequences from sequence_id
    on, per_sequence in each, from the offset on.
    """
    runs, sequences = [], 0
    rooms: list[int] = []  # the free lengths that occur, sorted
    free: dict[int, list[tuple[int, int]]] = {}  # free length: (first sequence, number of sequences)

    def put(room: int, first: int, number: int) -> None:
        if room and number:
            if room not in free:
                free[room] = []
                insort(rooms, room)
            free[room].append((first, number))

    for length in sorted(counts, reverse=True):
        left, number = counts[length], 0
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, open_sequences = free[room].pop()
                if not free[room]:
                    del free[room], rooms[at]
            else:
                room, first = capacity, sequences
                open_sequences = -(-left // (capacity // length))
                sequences += open_sequences
            each = room // length
            placed = min(left, each * open_sequences)
            full, rest = divmod(placed, each)
            runs.append((length, number, placed, first, each, capacity - room))
            put(room - each * length, first, full)
            put(room - rest * length, first + full, int(rest > 0))
            put(room, first + full + (rest > 0), open_sequences - full - (rest > 0))
            left, number = left - placed, number + placed
    return runs


def pack(spark: SparkSession, pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """``pieces`` with the sequence_id and offset at which each lies.

    ``pieces`` has a ``length`` of 1 to ``capacity`` in each row; its other columns are
    carried along and should be narrow.  Pieces fill each sequence from 0 without gaps.
    """
    work = Workspace(spark, "packing")
    pieces = work.store("pieces", pieces.withColumn("_row", F.monotonically_increasing_id()))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    runs = spark.createDataFrame(
        plan_slots(counts, capacity),
        "length long, _first long, _count long, _sequence long, _each long, _offset long")

    shares = sum(counts.values()) // NUMBERED_AT_ONCE + 1
    shared = pieces.withColumn("_share", F.pmod(F.xxhash64("_row"), F.lit(shares)))
    before = (shared.groupBy("length", "_share").count().withColumn("_before", F.sum("count").over(
        Window.partitionBy("length").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1))).drop("count"))
    number = F.row_number().over(Window.partitionBy("length", "_share").orderBy("_row")) - 1
    numbered = (shared.withColumn("_number", number).join(before, ["length", "_share"])
                .withColumn("_number", F.col("_number") + F.coalesce("_before", F.lit(0))))
    nth = F.col("_number") - F.col("_first")
    return (
        numbered.join(F.broadcast(runs), "length").where((nth >= 0) & (nth < F.col("_count")))
        .withColumn("sequence_id", F.expr("_sequence + (_number - _first) div _each"))
        .withColumn("offset", F.col("_offset") + nth % F.col("_each") * F.col("length"))
        .select(*[c for c in pieces.columns if c != "_row"], "sequence_id", "offset"))
