"""Hashes of the words of many texts at once, from their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

U64 = np.uint64
STEP = U64(0x9E3779B97F4A7C15)
#: Texts are hashed in groups of about so many bytes; a longer text is a group of its own.
GROUP_BYTES = 2_000_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


#: A value for each byte, equal for both cases of an ASCII letter; 0 for white space.
BYTES = mix(np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(U64) * STEP + STEP) | U64(1)
BYTES[[32, *range(9, 14)]] = 0

#: Odd powers of an odd base and their inverses modulo 2**64, grown on demand.
_BASE = 0x5851F42D4C957F2D
_powers = [np.ones(1, U64), np.ones(1, U64)]


def powers(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            factors = np.full(max(n, 2 * len(_powers[i])), base, U64)
            factors[0] = 1
            _powers[i] = np.multiply.accumulate(factors)
    return _powers


def text_groups(texts: pa.Array, size: int = GROUP_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``size`` bytes of text each."""
    ends = np.cumsum([0, *(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))])
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + size, "right")) - 1)
        yield first, min(last, len(texts))
        first = last


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash and the length of every word of the texts, in order, and the words per text.

    A word is a run of bytes other than ASCII white space; the case of ASCII
    letters is ignored.
    """
    data = np.frombuffer(b" ".join([*texts, b""]), np.uint8)
    values = BYTES[data]
    inside = values != 0
    edges = np.diff(inside.astype(np.int8), prepend=np.int8(0), append=np.int8(0))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    limits = np.cumsum([0, *(len(t) + 1 for t in texts)])
    counts = np.diff(np.searchsorted(starts, limits))
    if not len(starts):
        return np.empty(0, U64), np.empty(0, np.int64), counts
    up, down = powers(len(data) + 1)
    sums = np.add.reduceat(values * up[:len(data)], starts)
    return mix(sums * down[starts]), ends - starts, counts


def shingles(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, the place of their first word, and the runs per text.

    A text of fewer words has one run, all of its words; a text without words has none.
    """
    runs = np.where(counts > 0, np.maximum(counts - width + 1, 1), 0)
    starts = np.cumsum(counts) - counts
    first = np.arange(runs.sum()) + np.repeat(starts - (np.cumsum(runs) - runs), runs)
    ends = np.repeat(starts + counts, runs)
    padded = np.concatenate([words, np.zeros(width, U64)])
    total = np.zeros(len(first), U64)
    for k in range(width):
        total = total * STEP + np.where(first + k < ends, padded[first + k], U64(0))
    return mix(total), first, runs
