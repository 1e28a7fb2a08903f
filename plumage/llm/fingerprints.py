"""SimHash fingerprints of texts, and the search for fingerprints that differ in few bits."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumage.llm.common import stored
from plumage.llm.words import GROUP_BYTES, STEP, U64, mix, shingles, word_hashes

BITS = 256
WORDS = BITS // 64
#: Runs of so many words are the terms that vote.
TERM = 2
#: Votes are added up in eight-bit lanes, so a block holds at most 255 / 3 terms.
LANES, BLOCK = U64(0x0101010101010101), 85
#: Texts whose weighted terms have a cosine of 0.996 differ in about BITS * acos(0.996) / pi bits.
RADIUS = round(BITS * math.acos(0.996) / math.pi)
#: Tables of fingerprints, one for each block of 32 bits, and into how many pieces each is dealt.
TABLES, PIECES = BITS // 32, 8
#: So many fingerprints are compared at a time.
COMPARED = 1 << 17
SEEDS = np.arange(1, WORDS + 1, dtype=U64) * STEP


def fingerprints(texts: list[str]) -> np.ndarray:
    """The fingerprint of each text, as rows of four 64-bit numbers.

    A term is a run of two words (a single word if there is no more).  Each
    bit of its hash votes for or against the same bit of the fingerprint, with
    a weight of 1 plus the number of its words longer than three bytes, which
    plays down function words.  A tie gives 0, so a text without words has the
    fingerprint 0.
    """
    words, lengths, counts = word_hashes([t.encode("utf-8", "surrogatepass") for t in texts])
    terms, first, per_text = shingles(words, counts, TERM)
    result = np.zeros((len(texts), WORDS), U64)
    if not len(terms):
        return result
    long = np.concatenate([lengths > 3, np.zeros(TERM, bool)])
    ends = np.repeat(np.cumsum(counts), per_text)
    weight = np.ones(len(terms), U64)
    for k in range(TERM):
        weight += (long[first + k] & (first + k < ends)).astype(U64)

    full = np.flatnonzero(per_text)
    blocks = -(-per_text[full] // BLOCK)
    text_start = np.cumsum(per_text)[full] - per_text[full]
    block_first = np.cumsum(blocks) - blocks
    start = np.repeat(text_start, blocks) + BLOCK * (np.arange(blocks.sum()) - np.repeat(block_first, blocks))
    half = np.add.reduceat(weight, text_start).astype(np.int64)
    for w in range(WORDS):
        votes = mix(terms + SEEDS[w])
        for shift in range(8):
            lanes = np.add.reduceat(((votes >> U64(shift)) & LANES) * weight, start)
            sums = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), block_first, axis=0)
            won = (2 * sums > half[:, None]).astype(np.uint8)
            result[full, w] |= np.ascontiguousarray(won).view(U64).ravel() << U64(shift)
    return result


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal bits, row by row."""
    return 1 - np.bitwise_count(a ^ b).sum(axis=1) / BITS


def as_text(prints: np.ndarray) -> list[str]:
    return [row.astype(">u8").tobytes().hex() for row in prints]


DIGEST = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                    ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                    ("near_edited", pa.float64()), ("near_next", pa.float64())])
#: Digest rows, and the first and last text of each range of documents.
FOUND = pa.schema([*DIGEST, ("range", pa.int32()), ("edge", pa.string()), ("text", pa.string())])
SQL_DIGEST = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")


def digest(ids: list, texts: list[str], following: list[str]) -> list[dict]:
    """Compare each text with its edited form and with the text that follows it.

    In the edited form the last half of the code points (rounded down) gives
    way to as many from the start of the following text, or all of it.
    """
    edited = [own[:len(own) - len(own) // 2] + after[:len(own) // 2]
              for own, after in zip(texts, following, strict=True)]
    n = len(texts)
    # Neighbours in a stream follow each other, so only the last text is new among the following.
    prints = fingerprints([*texts, following[-1], *edited])
    own, after, changed = prints[:n], prints[1:n + 1], prints[n + 1:]
    return [dict(zip(DIGEST.names, row, strict=True)) for row in zip(
        ids, map(len, texts), (hashlib.sha256(t.encode("utf-8", "surrogatepass")).hexdigest() for t in edited),
        as_text(own), as_text(changed), likeness(own, changed).tolist(), likeness(own, after).tolist(), strict=True)]


def _stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest all texts of a sorted range but the last, and pass on its first and last text."""
    batch_of = lambda rows: pa.RecordBatch.from_pylist(rows, FOUND)
    ids, texts, held, number = [], [], 0, None
    for batch in batches:
        for i, t, r in zip(*(batch[c].to_pylist() for c in ("doc_id", "text", "range")), strict=True):
            if number is None:
                number = r
                yield batch_of([{"doc_id": i, "range": r, "edge": "first", "text": t}])
            ids.append(i)
            texts.append(t)
            held += len(t)
            if held > GROUP_BYTES and len(texts) > 1:
                yield batch_of(digest(ids[:-1], texts[:-1], texts[1:]))
                ids, texts, held = [i], [t], len(t)
    if len(texts) > 1:
        yield batch_of(digest(ids[:-1], texts[:-1], texts[1:]))
    if texts:
        yield batch_of([{"doc_id": ids[-1], "range": number, "edge": "last", "text": texts[-1]}])


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield pa.RecordBatch.from_pylist(digest([row["doc_id"]], [row["text"]], [row["following"]]), DIGEST)


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint each text, an edited form of it and the next document's text, and compare them.

    Takes doc_id and text; documents stand in the order of doc_id, and the last
    is followed by the first.  Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint (in hex), near_edited and near_next (shares
    of equal bits); ``digest`` describes the edited form.

    Texts are dealt out by ranges of doc_id and shuffled once.  Only the first
    and last text of each range meet their neighbours in a second, small step.
    Null texts count as empty.  Rows with equal or null ids stand next to each
    other, by the checksum of their texts.  A single document is its own
    neighbour.  An empty table gives no rows.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    order = ["doc_id", F.crc32(F.col("text").cast("binary"))]
    found = stored(texts.repartitionByRange(*order).sortWithinPartitions(*order)
                   .withColumn("range", F.spark_partition_id())
                   .mapInArrow(_stream, f"{SQL_DIGEST}, range int, edge string, text string"), "fingerprints")
    # At most two rows for each shuffle partition.
    firsts = found.where("edge = 'first'")
    by_range = Window.orderBy("range")
    after = firsts.select("range", F.coalesce(F.lead("range").over(by_range),
                                              F.min("range").over(Window.partitionBy())).alias("next"))
    ends = (found.where("edge = 'last'").select("doc_id", "text", "range").join(after, "range")
            .join(firsts.select(F.col("range").alias("next"), F.col("text").alias("following")), "next")
            .select("doc_id", "text", "following").mapInArrow(_pairs, SQL_DIGEST))
    return found.where("edge is null").select(*DIGEST.names).unionByName(ends)


def _count_in_table(asked: np.ndarray, prints: np.ndarray, times: np.ndarray, table: int, radius: int) -> np.ndarray:
    """For each row of ``asked``, how many documents have close ``prints`` that no earlier table shows."""
    found, step = np.zeros(len(asked), np.int64), max(1, COMPARED // len(asked))
    for i in range(0, len(prints), step):
        differ = asked[:, None] ^ prints[None, i:i + step]
        near = np.bitwise_count(differ).sum(axis=2) <= radius
        found += (near & ((differ == 0).argmax(axis=2) == table)) @ times[i:i + step]
    return found


def count_close(prints: DataFrame, asked: Column, radius: int = RADIUS) -> DataFrame:
    """(fingerprint, close): how many other documents have a fingerprint within ``radius`` bits, below ``TABLES``.

    ``prints`` has a column fingerprint, in hex, and one row per document.  The
    distinct fingerprints of rows where ``asked`` holds are looked up among
    those of all rows.  Null fingerprints take no part.

    The bits are cut into ``TABLES`` blocks, more than may differ, so two close
    fingerprints agree in at least one.  Each block has a table of all
    fingerprints, ordered by that block, in which a fingerprint meets those with
    the same one.  A table is dealt out in ``PIECES``, each with all that is
    looked up, so a block that very many texts share is split.
    """
    if not 0 <= radius < TABLES:
        raise ValueError(f"radius {radius} is not below {TABLES}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, np.zeros((0, TABLES), np.uint32)  # what is looked up at the latest place
        for batch in batches:
            if not batch.num_rows:
                continue
            places, times = batch["place"].to_numpy(), batch["times"].to_numpy()
            bits = np.frombuffer(b"".join(batch["bits"].to_pylist()), np.uint32).reshape(-1, TABLES)
            wanted = np.unique(places[times == 0])
            if len(held) and places[0] == last:
                wanted = np.union1d(wanted, places[:1])
            names, counts = [], []
            for place, start, end in zip(wanted.tolist(), np.searchsorted(places, wanted),
                                         np.searchsorted(places, wanted, "right"), strict=True):
                middle = start + np.count_nonzero(times[start:end] == 0)
                own = np.concatenate([held, bits[start:middle]]) if place == last else bits[start:middle]
                if middle < end:
                    found = _count_in_table(own, bits[middle:end], times[middle:end], place >> 40, radius)
                    names += [own[i].tobytes() for i in np.flatnonzero(found)]
                    counts += found[found > 0].tolist()
                if end == len(places):
                    last, held = place, own
            if last != places[-1]:
                last, held = places[-1], held[:0]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.binary()), pa.array(counts, pa.int64())], ["bits", "close"])

    distinct = stored(prints.where("fingerprint is not null").groupBy(F.unhex("fingerprint").alias("bits"))
                      .agg(F.count("*").alias("times"), F.max(F.coalesce(asked, F.lit(False))).alias("asked")), "fingerprints-distinct")
    block = lambda t: F.conv(F.hex(F.substring("bits", BITS // 8 // TABLES * t + 1, BITS // 8 // TABLES)), 16, 10).cast("long")
    place = lambda t, piece: F.lit(t << 40) + (piece.cast("long") * (1 << 32)) + block(t)
    every = F.array(*[place(t, F.pmod(F.xxhash64("bits"), F.lit(PIECES))) for t in range(TABLES)])
    each_piece = F.array(*[place(t, F.lit(piece)) for t in range(TABLES) for piece in range(PIECES)])
    # What is looked up stands first at its place, with 0 documents.
    tables = (distinct.select(F.explode(every).alias("place"), "times", "bits")
              .unionByName(distinct.where("asked").select(F.explode(each_piece).alias("place"), F.lit(0).cast("long").alias("times"), "bits")))
    return (tables.repartition("place").sortWithinPartitions("place", "times").mapInArrow(count, "bits binary, close long")
            .groupBy("bits").agg((F.sum("close") - 1).alias("close"))
            .select(F.lower(F.hex("bits")).alias("fingerprint"), "close"))
