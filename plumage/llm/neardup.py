"""Find near-duplicate documents: weighted MinHash signatures, bands, exact comparison, components."""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumage.llm.common import join_counted, join_marks, marks, stored
from plumage.llm.components import components
from plumage.llm.dartminhash import dart_signatures
from plumage.llm.words import STEP, U64, mix, shingles, text_groups, word_hashes
from plumage.session import run_folder, temporary_tables, write_table

#: 24 bands of 4 coordinates miss a pair of similarity 0.8 about three times in a million.
BANDS, ROWS = 24, 4
#: Texts compared by their rare runs are told apart by size in steps of this factor.
SIZE_STEP = 1.03


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One hash per band of each signature; equal only for the same band."""
    parts = signatures.reshape(len(signatures), BANDS, ROWS)
    key = np.arange(1, BANDS + 1, dtype=U64) * STEP
    for i in range(ROWS):
        key = mix(key ^ parts[:, :, i]) * STEP
    return key.view(np.int64)


def _runs(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words, _, counts = word_hashes(texts.cast(pa.binary()).fill_null(b"").to_pylist())
    runs, _, per_text = shingles(words, counts, width)
    return runs, per_text


def text_bands(texts: DataFrame, width: int) -> DataFrame:
    """The band keys of each text; null for a text without a word."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_groups(batch["text"]):
                part = batch.slice(first, last - first)
                runs, per_text = _runs(part["text"], width)
                found = band_keys(dart_signatures(runs, per_text, BANDS * ROWS))
                lists = pa.FixedSizeListArray.from_arrays(pa.array(found.ravel()), BANDS, mask=pa.array(per_text == 0))
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in ("doc_id", "hash", "check")), lists.cast(pa.list_(pa.int64()))],
                    ["doc_id", "hash", "check", "bands"])
    return texts.mapInArrow(keys, "doc_id long, hash long, check int, bands array<long>")


def shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """(id, runs): the sorted distinct 32-bit hashes of each text's word runs, as bytes."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in text_groups(batch["text"]):
                part = batch.slice(first, last - first)
                runs, per_text = _runs(part["text"], width)
                split = np.split((runs >> U64(32)).astype(np.uint32), np.cumsum(per_text)[:-1])
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array([np.unique(x).tobytes() for x in split], pa.binary())], ["id", "runs"])
    return texts.mapInArrow(sets, "id long, runs binary")


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs (a, b) whose sets have at least the given Jaccard similarity."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint32) for v in (x, y))
                if min(len(x), len(y)) < similarity * max(len(x), len(y)):
                    keep.append(False)
                    continue
                both = np.concatenate([x, y])
                both.sort(kind="stable")
                common = np.count_nonzero(both[1:] == both[:-1])
                keep.append(common >= similarity * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    left = sets.select(F.col("id").alias("a"), F.col("runs").alias("x"))
    right = sets.select(F.col("id").alias("b"), F.col("runs").alias("y"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y").mapInArrow(compare, "a long, b long")


def left_to_compare(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The rows (key, id, ...) of groups that still hold several classes, each with its ``class`` and the group's largest, ``main``."""
    held = (members.join(classes, members["id"] == classes["node"], "left")
            .withColumn("class", F.coalesce("component", "id")).drop("node", "component"))
    sizes = (held.groupBy("key", "class").agg(F.count("*").alias("rows")).groupBy("key")
             .agg(F.max(F.struct("rows", "class")).alias("main"), F.sum("rows").alias("rows")))
    return held.join(sizes.where("rows > main.rows").select("key", F.col("main.class").alias("main")), "key")


def exploded_runs(sets: DataFrame) -> DataFrame:
    """(id, size, run): one row for each run of a set, with the set's size."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, runs in zip(batch["id"].to_pylist(), batch["runs"], strict=True):
                runs = np.frombuffer(runs.as_buffer(), np.uint32).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (np.full_like(runs, key), np.full_like(runs, len(runs)), runs)],
                    ["id", "size", "run"])
    return sets.mapInArrow(rows, "id long, size long, run long")


def rare_run_keys(sets: DataFrame, similarity: float) -> DataFrame:
    """(key, id, size, rest, smaller): any two similar sets share a key, one of them with ``smaller`` set, the other without.

    Sets of m and n runs and similarity s have s / (1 + s) * (m + n) runs in
    common, so in an order that all sets follow they share a run from which on
    both hold at least that many.  The order starts with the rarest runs:
    texts with only a common passage, or too many runs of their own, share no
    key.  A larger set must offer more runs to smaller partners, so keys also
    tell the size of the smaller set, in steps of ``SIZE_STEP``.  ``rest`` is the
    number of runs from the shared one on that other sets hold too.
    """
    runs = stored(exploded_runs(sets), "neardup-runs")
    shared = stored(runs.groupBy("run").agg(F.count("*").alias("times")).where("times > 1"), "neardup-shared-runs")
    step = lambda size: F.floor(F.log(size) / log(SIZE_STEP))
    common = lambda partner: similarity / (1 + similarity) * (F.col("size") + partner) - 1e-6
    # Runs that no other set holds come first in the order and need no key.
    places = (join_counted(runs, shared, ["run"], "times").groupBy("id", "size")
              .agg(F.array_sort(F.collect_list(F.struct("times", "run"))).alias("runs"))
              .select("id", "size", F.size("runs").alias("known"), F.posexplode("runs").alias("place", "at"))
              .select("id", "size", "at.run", (F.col("known") - F.col("place")).alias("rest")))
    as_smaller = places.where(F.col("rest") >= common(F.col("size"))).select(
        F.xxhash64("run", step(F.col("size"))).alias("key"), "id", "size", "rest", F.lit(True).alias("smaller"))
    least = similarity * F.col("size")
    as_larger = (places.where(F.col("rest") >= common(least))
                 .withColumn("step", F.explode(F.sequence(step(least * (1 - 1e-9)), step(F.col("size")))))
                 .where(F.col("rest") >= common(F.greatest(least, F.pow(F.lit(SIZE_STEP), "step"))))
                 .select(F.xxhash64("run", "step").alias("key"), "id", "size", "rest", F.lit(False).alias("smaller")))
    return as_smaller.unionByName(as_larger)


def near_duplicates(docs: DataFrame, similarity: float = 0.8, width: int = 5) -> DataFrame:
    """(doc_id, text_id, class_id) for every row of (doc_id, text); other columns are ignored.

    Two texts are linked if their sets of ``width``-word runs have at least the
    given Jaccard similarity (case and white space aside); a class is all that
    links connect, named by its smallest doc_id.  text_id is the smallest
    doc_id with exactly this text.

    Equal texts are first folded into one.  Texts that share a band are in one
    bucket, and all are compared with the text of the bucket that shares most
    bands with others, so large groups of copies cost a few comparisons per
    text.  Texts of buckets that still hold several classes are compared where
    they share one of their rarest runs, which any two linked texts do.

    Texts without a word are linked only to equal ones.  Each null text is a
    class of its own.  Rows without doc_id get null for both.  An empty table gives no rows.
    """
    folder = run_folder(docs.sparkSession, "neardup-classes")
    text_key = [F.xxhash64("text").alias("hash"), F.hash("text").alias("check")]
    with temporary_tables(docs.sparkSession):
        by_text = write_table(text_classes(docs.where("doc_id is not null"), text_key, similarity, width), folder)
    return (docs.select("doc_id", *text_key).join(by_text, ["hash", "check"], "left")
            .select("doc_id", *[F.when(F.col("doc_id").isNotNull(), F.coalesce(c, "doc_id")).alias(c)
                                for c in ("text_id", "class_id")]))


def text_classes(known: DataFrame, text_key: list[Column], similarity: float, width: int) -> DataFrame:
    """(hash, check, text_id, class_id) for every distinct text."""
    signed = stored(text_bands(known.where("text is not null").select("doc_id", *text_key, "text"), width),
                    "neardup-signatures")
    texts = stored(signed.groupBy("hash", "check").agg(F.min(F.struct("doc_id", "bands")).alias("t"))
                   .select("hash", "check", F.col("t.doc_id").alias("id"), "t.bands"), "neardup-texts")
    rows = texts.select("id", F.explode("bands").alias("key"))
    buckets = stored(rows.groupBy("key").agg(F.count("*").alias("times")).where("times > 1"), "neardup-buckets")
    members = stored(rows.join(buckets, "key"), "neardup-members")
    central = members.groupBy("id").agg(F.sum("times").alias("near"))
    centres = (members.join(central, "id").groupBy("key")
               .agg(F.max(F.struct("near", (-F.col("id")).alias("order"))).alias("most"))
               .select("key", (-F.col("most.order")).alias("centre")))
    # Most texts share no bucket and stay where they are.
    near = join_marks(known.select(F.col("doc_id").alias("id"), "text"), F.xxhash64("id"),
                      marks(members.select(F.xxhash64("id"))), "left_semi")
    sets = stored(shingle_sets(near.join(central.select("id"), "id", "left_semi").dropDuplicates(["id"]), width),
                  "neardup-sets")

    pair = [F.greatest("id", "centre").alias("a"), F.least("id", "centre").alias("b")]
    pairs = members.join(centres, "key").where("id <> centre").select(*pair).distinct()
    links = stored(similar_pairs(pairs, sets, similarity), "neardup-links")
    classes = components(links)
    left = stored(left_to_compare(members.select("key", "id"), classes).select("id").distinct(), "neardup-left")
    keys = stored(rare_run_keys(sets.join(left, "id", "left_semi"), similarity), "neardup-keys")
    groups = stored(left_to_compare(keys, classes), "neardup-groups")
    others = groups.where("class <> main").select(
        "key", F.col("id").alias("centre"), F.col("class").alias("own"), (~F.col("smaller")).alias("smaller"),
        F.col("size").alias("own_size"), F.col("rest").alias("own_rest"))
    enough = F.least("rest", "own_rest") >= similarity / (1 + similarity) * (F.col("size") + F.col("own_size")) - 1e-6
    pairs = groups.join(others, ["key", "smaller"]).where((F.col("class") != F.col("own")) & enough).select(*pair).distinct()
    more = stored(similar_pairs(pairs, sets, similarity), "neardup-links")
    if not more.isEmpty():
        classes = components(links.unionByName(more))
    return texts.join(classes, F.col("id") == F.col("node"), "left").select(
        "hash", "check", F.col("id").alias("text_id"), F.coalesce("component", "id").alias("class_id"))
