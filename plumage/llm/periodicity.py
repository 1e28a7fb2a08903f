"""Find the periodic runs of texts: stretches of words that repeat a shorter one several times.

How far a text agrees with itself from two places on is answered in constant
time.  Only the suffixes at places of a difference cover are sorted: whatever
two places are asked for, some shift below 16 moves both onto the cover.  So a
few words are compared one by one, and a range minimum over the sorted suffixes
gives the rest.

A run of period p matches itself p words on for at least (exponent - 1) * p
words, so it holds a point of a grid with a step of (exponent - 2) * p.  Over
all periods these grids have about n * ln(n) / 2 points, which are looked at
together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from plumage.llm.words import text_groups

#: Any two residues modulo COVER differ as some two places of PLACES do.
COVER, PLACES = 16, np.array([0, 1, 2, 5, 8])
#: The shift below COVER that moves two places with these residues onto the cover.
SHIFT = np.array([[next(d for d in range(COVER) if (i + d) % COVER in PLACES and (j + d) % COVER in PLACES)
                   for j in range(COVER)] for i in range(COVER)])
#: So many grid points are looked at together.
POINTS = 1 << 20


def _ranks(first: np.ndarray, step: int) -> np.ndarray:
    """The rank of each block joined with the block ``step`` places on; none sorts first."""
    second = np.zeros_like(first)
    second[:max(0, len(first) - step)] = first[step:]
    return np.unique(first * (first.max() + 1) + second, return_inverse=True)[1] + 1


class Agreement:
    """How many words a sequence has in common from any two of its places on.

    ``words`` are numbers from 1 on; each text in it ends with a number of its own.
    """

    def __init__(self, words: np.ndarray):
        self.words = words
        blocks = [words]  # ranks of blocks of 1, 2, 4, 8, 16 words
        while 1 << (len(blocks) - 1) < COVER:
            blocks.append(_ranks(blocks[-1], 1 << (len(blocks) - 1)))
        places = np.flatnonzero(np.isin(np.arange(len(words)) % COVER, PLACES))
        # The sampled place COVER words on always stands len(PLACES) samples on.
        levels = [np.unique(blocks.pop()[places], return_inverse=True)[1] + 1]
        while levels[-1].max() < len(places):
            levels.append(_ranks(levels[-1], len(PLACES) << (len(levels) - 1)))
        self.rank = levels.pop() - 1
        order = np.empty(len(places), np.int64)
        order[self.rank] = np.arange(len(places))

        a, b = order[:-1].copy(), order[1:].copy()
        common = np.zeros(len(a), np.int64)
        for k in range(len(levels) - 1, -1, -1):
            same = self._same(levels[k], a, b)
            a, b = a + same * (len(PLACES) << k), b + same * (len(PLACES) << k)
            common += same * (COVER << k)
        a, b = places[order[:-1]] + common, places[order[1:]] + common
        for k in range(len(blocks) - 1, -1, -1):
            same = self._same(blocks[k], a, b)
            a, b, common = a + (same << k), b + (same << k), common + (same << k)
        self.least = [common]
        while 2 << (len(self.least) - 1) <= len(common):
            last, half = self.least[-1], 1 << (len(self.least) - 1)
            self.least.append(np.minimum(last[:-half], last[half:]))

    @staticmethod
    def _same(ranks: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        last = len(ranks) - 1
        return ((np.maximum(a, b) <= last) & (ranks[np.minimum(a, last)] == ranks[np.minimum(b, last)])).astype(np.int64)

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """The number of equal words from the places i and j on; i and j are never equal."""
        shift, length, live = SHIFT[i % COVER, j % COVER], np.zeros(len(i), np.int64), np.arange(len(i))
        while len(live):
            live = live[length[live] < shift[live]]
            live = live[self.words[i[live] + length[live]] == self.words[j[live] + length[live]]]
            length[live] += 1
        met = np.flatnonzero(length == shift)
        ranks = [self.rank[at // COVER * len(PLACES) + np.searchsorted(PLACES, at % COVER)]
                 for at in (i[met] + shift[met], j[met] + shift[met])]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp((high - low).astype(float))[1] - 1
        for k in np.unique(level):
            own = level == k
            length[met[own]] += np.minimum(self.least[k][low[own]], self.least[k][high[own] - (1 << int(k))])
        return length


def periodic_runs(words: np.ndarray, counts: np.ndarray, shortest: int,
                  exponent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, start, length, period) of all runs, by text, start and period.

    ``words`` holds the texts one after the other, each followed by a number of
    its own; ``counts`` the words per text without that.
    """
    agreement = Agreement(words)
    begins = np.cumsum(counts + 1) - counts - 1
    periods = np.where(counts >= shortest, counts // exponent, 0)
    text = np.repeat(np.arange(len(counts)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    step = (exponent - 2) * period
    points = -(-(counts[text] - period) // step)
    ends = np.cumsum(points)
    found, first = [], 0
    while first < len(text):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] - points[first] + POINTS, "right")))
        own = np.repeat(np.arange(first, last), points[first:last])
        number = np.arange(len(own)) - np.repeat(np.cumsum(points[first:last]) - points[first:last], points[first:last])
        at, p = begins[text[own]] + number * step[own], period[own]
        hit = np.flatnonzero(words[at] == words[at + p])
        right = np.zeros(len(own), np.int64)
        right[hit] = agreement.common(at[hit], at[hit] + p[hit])
        # Of the grid points in one stretch, the first one stands for it.
        seen = np.zeros(len(own), bool)
        seen[1:] = (right[:-1] >= step[own[1:]]) & (number[1:] > 0)
        hit = np.flatnonzero((right >= p) & ~seen)
        own, at, p, right = own[hit], at[hit], p[hit], right[hit]
        low, high = np.maximum(begins[text[own]], at - step[own] + 1), at.copy()
        while (low < high).any():  # the stretch starts at the first place that matches up to the grid point
            middle = (low + high) // 2
            reaches = agreement.common(middle, middle + p) >= at - middle
            low, high = np.where(reaches, low, middle + 1), np.where(reaches, middle, high)
        length = at + right + p - low
        good = length >= np.maximum(shortest, exponent * p)
        found.append(np.stack([text[own], low - begins[text[own]], length, p])[:, good])
        first = last
    if not found:
        return (np.zeros(0, np.int64),) * 4
    runs = np.concatenate(found, axis=1)
    # A stretch also has the multiples of its smallest period.
    runs = runs[:, np.lexsort(runs[[3, 2, 1, 0]])]
    runs = runs[:, np.append(True, (np.diff(runs[:3]) != 0).any(axis=0))[:runs.shape[1]]]
    return tuple(runs[:, np.lexsort(runs[[3, 1, 0]])])


RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def collapse_runs(docs: DataFrame, shortest: int = 6, exponent: int = 4) -> DataFrame:
    """(doc_id, runs, text) for every row of (doc_id, text); other columns are ignored.

    A run is a stretch of consecutive words with smallest period q, at least
    ``shortest`` words and ``exponent`` (3 or more) times q long, that no
    neighbouring word extends.  ``runs`` lists start (the number of its first
    word), length and period of each, by start and period.  ``text`` keeps the
    first q words of each run and all words outside of runs, joined by a space.

    Words are runs of anything but ASCII white space and are compared exactly.
    Null and empty texts give no runs and an empty text.  Repeated rows give
    repeated results; a null doc_id stays null.  An empty table gives no rows.
    Memory grows with the longest text, by about 200 bytes a word.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_groups(batch["text"]):
                part = batch.slice(first, last - first)
                yield collapse_group(part["doc_id"], part["text"], shortest, exponent)
    return docs.select("doc_id", "text").mapInArrow(
        find, "doc_id long, runs array<struct<start long, length long, period long>>, text string")


def collapse_group(ids: pa.Array, texts: pa.Array, shortest: int, exponent: int) -> pa.RecordBatch:
    split = [t.split() for t in texts.cast(pa.binary()).fill_null(b"").to_pylist()]
    counts = np.array([len(words) for words in split], np.int64)
    numbers = np.asarray(pa.array([w for words in split for w in words], pa.binary())
                         .dictionary_encode().indices, np.int64) + len(split) + 1
    ends = np.cumsum(counts + 1) - 1
    sequence = np.empty(len(numbers) + len(split), np.int64)
    sequence[ends] = np.arange(1, len(split) + 1)
    sequence[np.delete(np.arange(len(sequence)), ends)] = numbers
    text, start, length, period = periodic_runs(sequence, counts, shortest, exponent)

    change = np.zeros(len(sequence) + 1, np.int64)
    begins = ends - counts
    np.add.at(change, begins[text] + start + period, 1)
    np.add.at(change, begins[text] + start + length, -1)
    keep = np.cumsum(change) == 0
    changed = set(text.tolist())
    joined = [b" ".join(compress(words, keep[begins[i]:ends[i]]) if i in changed else words)
              for i, words in enumerate(split)]
    offsets = np.searchsorted(text, np.arange(len(split) + 1))
    runs = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(x, pa.int64()) for x in (start, length, period)], fields=list(RUN)))
    return pa.RecordBatch.from_arrays([ids, runs, pa.array(joined, pa.binary()).cast(pa.string())],
                                      ["doc_id", "runs", "text"])
