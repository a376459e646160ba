"""HyperMinHash sketches of hash sets: registers, bands and similarity estimates.

A set's 64-bit hashes fall into buckets by their first bits.  Of each bucket's
smallest hash a register keeps the number of leading zeros and the ten bits
after the first one, which is 16 bits instead of 64.  A bucket that got no hash
borrows the register of another bucket, chosen by a fixed random preference, so
that small sets collide as often as large ones of the same similarity.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

from etoile.llm.shingles import mix

BUCKET_BITS = 7
REGISTERS = 1 << BUCKET_BITS
MANTISSA_BITS = 10
BAND_WIDTH = 4
BANDS = REGISTERS // BAND_WIDTH

_STARTS = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(64 - BUCKET_BITS)
_PREFERENCE = mix(np.arange(1, REGISTERS * REGISTERS + 1, dtype=np.uint64)).reshape(REGISTERS, REGISTERS)
_ZEROS = np.arange(64 - BUCKET_BITS)


def sketch(sets: Iterable[np.ndarray]) -> np.ndarray:
    """A row of registers (uint16) for each sorted, non-empty set of hashes."""
    rows = []
    for hashes in sets:
        at = np.searchsorted(hashes, _STARTS)
        filled = np.diff(at, append=len(hashes)) > 0
        smallest = hashes[np.minimum(at, len(hashes) - 1)]
        if not filled.all():
            donors, empty = np.flatnonzero(filled), np.flatnonzero(~filled)
            smallest[empty] = smallest[donors[_PREFERENCE[np.ix_(empty, donors)].argmin(1)]]
        rows.append(smallest)
    if not rows:
        return np.empty((0, REGISTERS), np.uint16)
    # A float64 holds the position of the first one bit as its exponent and the bits after it as its mantissa.
    rest = (np.stack(rows) << np.uint64(BUCKET_BITS)) & ~np.uint64(0x7FF) | np.uint64(1 << 11)
    return (rest.astype(np.float64).view(np.uint64) >> np.uint64(52 - MANTISSA_BITS)).astype(np.uint16)


def band_keys(registers: np.ndarray) -> np.ndarray:
    """For each row of registers, a 64-bit key per band; the band's number is part of its key."""
    packed = np.ascontiguousarray(registers).view(np.uint64)
    return mix(mix(packed) + np.arange(1, BANDS + 1, dtype=np.uint64))


def chance_matches(n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """The share of registers in which two sets of n and m hashes agree though their smallest hashes differ."""
    def octaves(size):
        mean = np.maximum(size, 1)[..., None] / REGISTERS
        return np.exp(-mean * 2.0 ** -(_ZEROS + 1)) - np.exp(-mean * 2.0 ** -_ZEROS)
    return (octaves(n) * octaves(m)).sum(-1) / (1 << MANTISSA_BITS)


def estimate(matches: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
    """Jaccard similarity from the number of equal registers, less the matches expected by chance."""
    chance = chance_matches(n, m)
    return (matches / REGISTERS - chance) / (1 - chance)
