"""Weighted MinHash signatures by throwing darts.

Every element owns a region, as wide as its weight, over an endless rank axis.
Darts fall on it with density 1 at places that depend on the element alone, so
two sets see the same darts wherever their regions overlap.  A dart names one
coordinate of the signature, and the earliest dart of each coordinate stays.
Two sets agree in a coordinate with a probability equal to their weighted
Jaccard similarity.  For k coordinates about k * (ln k + 2) darts are looked
at, whatever the size of the set.
"""

from __future__ import annotations

import numpy as np

from plumage.llm.words import STEP, U64, mix

COLUMN = U64(0xD6E8FEB86659FD93)


def dart_signatures(elements: np.ndarray, counts: np.ndarray, k: int,
                    weights: np.ndarray | None = None) -> np.ndarray:
    """One row of ``k`` dart ids for each set; sets without weight get zeros.

    ``elements`` holds the hashes of all sets' elements, one set after the
    other; ``counts`` the elements per set.  ``weights`` default to 1.  An
    element that a set repeats with weight 1 counts once.
    """
    owner = np.repeat(np.arange(len(counts)), counts)
    if weights is not None:
        # A region is cut into columns of width 1; the last one may be narrower.
        columns = np.ceil(weights).astype(np.int64)
        column = np.arange(columns.sum()) - np.repeat(np.cumsum(columns) - columns, columns)
        elements, owner = np.repeat(elements, columns) + column.astype(U64) * COLUMN, np.repeat(owner, columns)
        widths = np.minimum(np.repeat(weights, columns) - column, 1.0)
    else:
        widths = np.ones(len(elements))
    total = np.bincount(owner, widths, minlength=len(counts))
    best = np.full(len(counts) * k, np.inf)
    ids = np.zeros(len(counts) * k, U64)
    darts = k * (np.log(k) + 2)
    todo = total > 0
    while todo.any():
        reach = np.where(todo, darts / np.maximum(total, 1e-300), 0)
        best.reshape(-1, k)[todo] = np.inf
        live = np.flatnonzero(todo[owner])
        state, rank = mix(elements[live] + STEP), np.zeros(len(live))
        while len(live):
            state = mix(state + STEP)
            rank = rank - np.log(((state >> U64(11)).astype(float) + 0.5) * 2.0 ** -53)
            near = rank < reach[owner[live]]
            live, state, rank = live[near], state[near], rank[near]
            place = mix(state ^ COLUMN)
            hit = (place >> U64(11)).astype(float) * 2.0 ** -53 < widths[live]
            slot = owner[live] * k + (mix(place) % U64(k)).astype(np.int64)
            slot, first, dart = slot[hit], rank[hit], state[hit]
            np.minimum.at(best, slot, first)
            won = best[slot] == first
            ids[slot[won]] = dart[won]
        todo = todo & np.isinf(best.reshape(-1, k)).any(axis=1)
        darts *= 2  # a set with an empty coordinate is looked at further up the rank axis
    return ids.reshape(-1, k)
