"""Tell the language of a text by prediction by partial matching.

Each language has a tree of byte contexts up to ORDER bytes long.  A byte costs
-log2 of its probability in the longest context that has seen it; each longer
context adds the cost of its escape.  The counts stay frozen while texts are
scored, so the cost of a byte depends on its context alone and is looked up in
a table.  The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.llm.words import text_groups

ORDER = 3
#: Texts are scored in groups of about so many bytes: a byte takes some 100 bytes of memory meanwhile.
GROUP_BYTES = 400_000
UNKNOWN = "und"


def byte_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte of the texts with the ORDER bytes before it, as one number, and the bytes per text.

    Each text starts after line ends.
    """
    data = np.frombuffer(b"".join(b"\n" * ORDER + t for t in texts), np.uint8).astype(np.uint32)
    whole = np.zeros(max(len(data) - ORDER, 0), np.uint32)
    for k in range(ORDER + 1):
        whole = (whole << np.uint32(8)) | data[k:len(data) - ORDER + k]
    counts = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(counts + ORDER) - counts - ORDER
    return whole[np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())], counts


class ContextTrees:
    """Code lengths in bits under the frozen context trees of several languages."""

    def __init__(self, languages: list[str], windows: np.ndarray, language: np.ndarray, times: np.ndarray):
        """``times``: how often each of the ``windows`` occurs in the language of that index."""
        self.languages, n = languages, len(languages)
        self.seen, self.cost, self.contexts, self.escape = [], [], [], []
        shorter = np.full((1, n), 8.0)
        for order in range(ORDER + 1):
            part = windows & np.uint32((1 << 8 * (order + 1)) - 1)
            seen, place = np.unique(part, return_inverse=True)
            count = np.zeros((len(seen), n))
            np.add.at(count, (place, language), times)
            contexts, place = np.unique(seen >> np.uint32(8), return_inverse=True)
            total, kinds = np.zeros((len(contexts), n)), np.zeros((len(contexts), n))
            np.add.at(total, place, count)
            np.add.at(kinds, place, count > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0.0)
                own = np.log2((total + kinds)[place] / count)
            if order:
                rest = np.searchsorted(self.seen[-1], seen & np.uint32((1 << 8 * order) - 1))
                shorter = self.cost[-1][rest]
            self.seen.append(seen)
            self.contexts.append(contexts)
            self.escape.append(escape)
            self.cost.append(np.where(count > 0, own, escape[place] + shorter))

    def bits(self, windows: np.ndarray, order: int = ORDER) -> np.ndarray:
        """The cost of each window's last byte in each language."""
        if order < 0:
            return np.full((len(windows), len(self.languages)), 8.0)
        part = windows & np.uint32((1 << 8 * (order + 1)) - 1)
        place = np.minimum(np.searchsorted(self.seen[order], part), len(self.seen[order]) - 1)
        cost = self.cost[order][place]
        new = np.flatnonzero(self.seen[order][place] != part)
        if len(new):
            context = part[new] >> np.uint32(8)
            at = np.minimum(np.searchsorted(self.contexts[order], context), len(self.contexts[order]) - 1)
            known = (self.contexts[order][at] == context)[:, None]
            cost[new] = np.where(known, self.escape[order][at], 0.0) + self.bits(windows[new], order - 1)
        return cost

    def text_bits(self, texts: list[bytes]) -> np.ndarray:
        """The code length of each text in each language."""
        windows, counts = byte_windows(texts)
        found, filled = np.zeros((len(texts), len(self.languages))), counts > 0
        if filled.any():
            found[filled] = np.add.reduceat(self.bits(windows), (np.cumsum(counts) - counts)[filled], axis=0)
        return found


def learn_languages(labelled: DataFrame, sample_bytes: int = 3_000_000) -> ContextTrees | None:
    """Context trees from (doc_id, text, lang); None if no row has both text and language.

    Whole texts are taken by the hash of their doc_id, about ``sample_bytes``
    of each language and at least one document.  Their counts are added up by Spark; what reaches the
    driver is bounded by the sample.
    """
    known = labelled.where("text is not null and text <> '' and lang is not null")
    # The chance of a document is a multiple of this.
    unit = 2.0 ** -53
    chance = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) * F.lit(unit)
    sizes = {r.lang: r for r in known.groupBy("lang").agg(
        F.sum(F.octet_length("text")).alias("size"), F.min(chance).alias("least")).collect()}
    if not sizes:
        return None
    languages = sorted(sizes)
    share = F.create_map(*[x for name in languages for x in (
        F.lit(name), F.lit(max(min(1.0, sample_bytes / sizes[name].size), sizes[name].least + unit)))])[F.col("lang")]
    number = F.create_map(*[x for i, name in enumerate(languages) for x in (F.lit(name), F.lit(i))])[F.col("lang")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            language = batch["language"].to_numpy()
            for i in np.unique(language):
                texts = batch["text"].filter(pa.array(language == i))
                for first, last in text_groups(texts, GROUP_BYTES):
                    windows, _ = byte_windows(texts[first:last].cast(pa.binary()).to_pylist())
                    found, times = np.unique(windows, return_counts=True)
                    yield pa.RecordBatch.from_pydict({
                        "language": pa.array(np.full(len(found), i, np.int32)),
                        "window": pa.array(found.astype(np.int64)), "times": pa.array(times.astype(np.int64))})

    counts = (known.where(chance < share).select(number.alias("language"), F.lower("text").alias("text"))
              .mapInArrow(count, "language int, window long, times long")
              .groupBy("language", "window").agg(F.sum("times").alias("times")).toArrow())
    if not counts.num_rows:
        return None
    return ContextTrees(languages, counts["window"].to_numpy().astype(np.uint32),
                        counts["language"].to_numpy(), counts["times"].to_numpy())


def predict_languages(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """Add lang_pred, score and bits to every row; all columns of ``docs`` stay.

    score is the probability of the predicted language, all languages being
    equally likely beforehand; bits is the cost per byte in it.  Case is
    ignored.  Null texts and texts without a letter get ``und``, score 0 and
    null bits, and so does every text if ``trees`` is None.  Languages that tie
    go to the first by code point.  An empty table gives no rows.
    """
    def predict(texts: pa.Array) -> pa.Array:
        parts = []
        for first, last in text_groups(texts, GROUP_BYTES):
            group = texts[first:last].cast(pa.binary()).to_pylist()
            bits = trees.text_bits([t or b"" for t in group])
            best = bits.argmin(axis=1)
            least = bits.min(axis=1)
            score = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
            none = pa.array([t is None for t in group], pa.bool_())
            parts.append(pa.StructArray.from_arrays(
                [pa.array(np.array(trees.languages, object)[best], pa.string()), pa.array(score),
                 pa.array(least / np.maximum([len(t or b"") for t in group], 1))],
                ["lang_pred", "score", "bits"], mask=none))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
            [("lang_pred", pa.string()), ("score", pa.float64()), ("bits", pa.float64())]))

    kind = "lang_pred string, score double, bits double"
    worded = F.when(F.col("text").rlike(r"\p{L}"), F.lower("text"))
    found = F.lit(None).cast(f"struct<{kind.replace(' ', ':').replace(',:', ',')}>") if trees is None else (
        F.arrow_udf(predict, kind)(worded))
    return (docs.withColumn("_found", found)
            .withColumn("lang_pred", F.coalesce("_found.lang_pred", F.lit(UNKNOWN)))
            .withColumn("score", F.coalesce("_found.score", F.lit(0.0)))
            .withColumn("bits", F.col("_found.bits")).drop("_found"))
