"""Pack documents into sequences of fixed length: best fit under conflicts.

A document longer than a sequence fills whole ones; what remains of it is
packed with others.  Pieces go, longest first, into the open bin that they fill
best.  A bin carries two bitmaps: the sources of which it may take no more, and
the duplicate clusters in it.  If the tightest bin is in conflict with a piece,
the search goes on to its successor in the order of free room, until a bin is
compatible or a new one is opened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumage.llm.common import stored


#: Bins filled to a smaller share are packed again without the limit on sources.
FULL = 0.95


class Rooms:
    """Bins in the order of their free room; a bitmap of the rooms in use finds successors."""

    def __init__(self) -> None:
        self.used, self.bins = 0, {}

    def add(self, room: int, number: int) -> None:
        self.bins.setdefault(room, []).append(number)
        self.used |= 1 << room

    def remove(self, room: int, place: int) -> int:
        own = self.bins[room]
        own[place], own[-1] = own[-1], own[place]
        number = own.pop()
        if not own:
            del self.bins[room]
            self.used ^= 1 << room
        return number

    def successors(self, room: int) -> Iterator[int]:
        """The rooms in use that are at least ``room``, smallest first."""
        rest = self.used >> room << room
        while rest:
            low = rest & -rest
            yield low.bit_length() - 1
            rest ^= low


def best_fit(sizes: np.ndarray, sources: np.ndarray, clusters: np.ndarray, length: int,
             per_source: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each piece and its first word there.

    No bin holds two pieces of a cluster or more than ``per_source`` pieces of
    a source.  Pieces with cluster -1 conflict with none.
    """
    order = np.lexsort((np.arange(len(sizes)), clusters, sources, -sizes)).tolist()
    bins, starts = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    free, closed, held, taken = [], [], [], []  # per bin: room, closed sources, clusters, pieces by source
    by_closed: dict[int, Rooms] = {}  # bins that are closed to the same sources share an index
    sizes, sources, clusters = sizes.tolist(), sources.tolist(), clusters.tolist()

    def find(size: int, source: int, cluster: int) -> int | None:
        best = None
        for sources_closed, rooms in by_closed.items():
            if sources_closed >> source & 1:
                continue
            for room in rooms.successors(size):
                if best is not None and room >= best[0]:
                    break
                place = next((i for i, b in enumerate(rooms.bins[room])
                              if cluster < 0 or not held[b] >> cluster & 1), None)
                if place is not None:
                    best = room, rooms, place
                    break
        return None if best is None else best[1].remove(best[0], best[2])

    full = None  # a kind of piece for which no open bin is left; new bins hold that cluster themselves
    for i in order:
        size, source, cluster = sizes[i], sources[i], clusters[i]
        kind = size, source, cluster
        number = None if cluster >= 0 and kind == full else find(*kind)
        if number is None:
            full, number = kind, len(free)
            free.append(length)
            closed.append(0)
            held.append(0)
            taken.append({})
        bins[i], starts[i] = number, length - free[number]
        free[number] -= size
        taken[number][source] = taken[number].get(source, 0) + 1
        if taken[number][source] >= per_source:
            closed[number] |= 1 << source
        if cluster >= 0:
            held[number] |= 1 << cluster
        if free[number]:
            by_closed.setdefault(closed[number], Rooms()).add(free[number], number)
    return bins, starts


def pack_batch(docs: pa.Table, length: int, per_source: int, batch: int) -> dict[str, np.ndarray]:
    """The pieces of one batch of documents: the row each belongs to, and its place."""
    sizes = docs["size"].to_numpy()
    code = lambda c: np.asarray(docs[c].combine_chunks().dictionary_encode(null_encoding="encode").indices)
    clusters = code("cluster")
    # Only clusters that the batch repeats need a bit.
    again = (np.bincount(clusters) > 1)[clusters] & docs["cluster"].is_valid().to_numpy()
    clusters = np.where(again, np.unique(np.where(again, clusters, -1), return_inverse=True)[1], -1)

    whole = sizes // length
    rows = np.repeat(np.arange(len(sizes)), whole)
    piece = np.arange(len(rows)) - np.repeat(np.cumsum(whole) - whole, whole)
    rest = np.flatnonzero(sizes % length)
    pieces = sizes[rest] % length, code("source")[rest], clusters[rest]
    bins, starts = best_fit(*pieces, length, per_source)
    # Where a source has more pieces than the others can mix with, bins stay part-filled.  Their
    # pieces are packed again without the limit on sources.
    poor = (np.bincount(bins, pieces[0]) < FULL * length)[bins]
    again, starts[poor] = best_fit(*(x[poor] for x in pieces), length, len(rest) + 1)
    bins[poor] = again + len(rest)
    return {"row": np.concatenate([rows, rest]), "piece": np.concatenate([piece, whole[rest]]),
            "words": np.concatenate([np.full(len(rows), length), sizes[rest] % length]),
            "bin": np.concatenate([np.arange(len(rows)), bins + len(rows)]) + (batch << 32),
            "start": np.concatenate([np.zeros(len(rows), np.int64), starts])}


def pack_documents(docs: DataFrame, size: Column, cluster: Column, length: int = 4096, per_source: int = 4,
                   batch_rows: int = 20_000) -> DataFrame:
    """(doc_id, source, size, piece, first, words, bin, start) for every piece of every document.

    Takes doc_id and source; ``size`` gives a document's length in words and
    ``cluster`` a number that its duplicates share, or null.  ``first`` is the
    piece's first word in the document, ``start`` its place in the bin.  The
    pieces of a document cover it without gap or overlap.  A bin holds at most
    ``length`` words, ``per_source`` pieces of a source and one of a cluster;
    only the whole sequences of one long document follow each other freely.
    Pieces that would leave their bins less than ``FULL`` that way share bins
    regardless of their source.

    Documents are dealt by hash into batches of about ``batch_rows``, packed
    apart from each other; a batch leaves a few bins part-filled.  Documents
    without words have one row with null from ``piece`` on.  A null source is
    a source of its own.  Repeated rows are packed as documents of their own.
    An empty table gives no rows.
    """
    sized = stored(docs.select("doc_id", "source", F.coalesce(size, F.lit(0)).cast("long").alias("size"),
                               cluster.cast("long").alias("cluster")), "packing-sizes")
    batches = max(1, -(-sized.count() // batch_rows))
    batch = F.pmod(F.xxhash64("doc_id", "size"), F.lit(batches)).alias("batch")

    def pack(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(c, "ascending") for c in ("doc_id", "size", "source", "cluster")])
        found = pack_batch(rows, length, per_source, rows["batch"][0].as_py())
        empty = np.flatnonzero(rows["size"].to_numpy() == 0)
        own = rows.select(["doc_id", "source", "size"]).take(np.concatenate([found["row"], empty]))
        found["first"] = found["piece"] * length
        for name in ("piece", "first", "words", "bin", "start"):
            own = own.append_column(name, pa.concat_arrays(
                [pa.array(found[name], pa.int64()), pa.nulls(len(empty), pa.int64())]))
        return own

    return sized.withColumn("batch", batch).groupBy("batch").applyInArrow(
        pack, "doc_id long, source string, size long, piece long, first long, words long, bin long, start long")
