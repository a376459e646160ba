"""Hashes of words and five-word shingles, computed over whole Arrow batches with numpy.

A word is a run of bytes other than space and tab to carriage return, with A-Z
lower-cased.  Words and shingles are named by 64-bit hashes, so that comparing
sets of shingles is comparing sorted integer arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5
#: Bytes of text hashed at once; bounds the memory of a task whatever the size of its batches.
SLICE_BYTES = 1_000_000

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over all output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_PLACE = mix(np.arange(1001, 1001 + SHINGLE_WORDS, dtype=np.uint64)) | np.uint64(1)


@cache
def _slice_powers(base: int) -> np.ndarray:
    found = np.full(SLICE_BYTES, base, np.uint64)
    found[0] = 1
    return np.multiply.accumulate(found)


def powers(base: int, n: int) -> np.ndarray:
    """The first n powers of a base, modulo 2^64."""
    found = _slice_powers(base)
    while len(found) < n:  # a row longer than a slice
        found = np.concatenate([found, found * found[-1] * np.uint64(base)])
    return found[:n]


def text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Pieces of a string column: first row, bytes, and row offsets into the bytes (null: empty).

    Rows stay whole; a piece holds several rows up to ``size`` bytes, or one longer row.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def text_segments(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Like ``text_slices``, but with rows longer than a slice cut at white space, so that no text is too long.

    Yields each segment's row, its first byte in that row, the bytes, and the segments' offsets into them.
    """
    for first, data, offsets in text_slices(texts, size):
        if len(data) <= size:
            yield np.arange(first, first + len(offsets) - 1), np.zeros(len(offsets) - 1, np.int64), data, offsets
            continue
        start = 0  # a slice this long is one row
        while start < len(data):
            end = min(start + size, len(data))
            if end < len(data):
                spaces = np.flatnonzero(_SPACE[data[start:end]])
                if len(spaces):
                    end = start + int(spaces[-1]) + 1
                else:  # no white space at all: cut before a whole code point
                    while data[end] & 0xC0 == 0x80:
                        end -= 1
            yield np.array([first]), np.array([start]), data[start:end], np.array([0, end - start])
            start = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end in the bytes; ``cuts`` marks bytes before which a word is cut as well."""
    inside = ~_SPACE[data]
    first = np.ones(len(data), bool)
    first[1:] = ~inside[:-1]
    first[offsets[:-1][offsets[:-1] < len(data)]] = True
    if cuts is not None:
        first |= cuts
    last = np.ones(len(data), bool)
    last[:-1] = ~inside[1:] | first[1:]
    return np.flatnonzero(inside & first), np.flatnonzero(inside & last) + 1


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start to its end, A-Z lower-cased."""
    # Prefix sums of byte * base^position give each span's polynomial hash as one difference.
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers(_BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(data))[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word in order, and each row's offsets into them."""
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    starts, ends = word_bounds(data, offsets)
    return hash_spans(data, starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Per row, the sorted distinct hashes of its shingles.

    A row with fewer words than a shingle has one hash for its whole sequence; one without words has none.
    """
    for _, data, offsets in text_slices(texts):
        words, rows = word_hashes(data, offsets)
        n = max(len(words) - SHINGLE_WORDS + 1, 0)
        runs = np.zeros(n, np.uint64)
        for k in range(SHINGLE_WORDS):
            runs += words[k:k + n] * _PLACE[k]
        runs = mix(runs)
        for start, end in zip(rows[:-1].tolist(), rows[1:].tolist()):
            if end - start >= SHINGLE_WORDS:
                found = np.sort(runs[start:end - SHINGLE_WORDS + 1])
                fresh = np.ones(len(found), bool)
                np.not_equal(found[1:], found[:-1], out=fresh[1:])
                yield found[fresh]
            elif end > start:
                yield mix((words[start:end] * _PLACE[:end - start]).sum(keepdims=True) + np.uint64(end - start))
            else:
                yield np.empty(0, np.uint64)
