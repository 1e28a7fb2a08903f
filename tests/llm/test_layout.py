"""Mixing, sharding and packing keep their promises on uneven corpora; all rows are made up."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from plumage.llm.common import word_count
from plumage.llm.mixing import GOLDEN, mix_sources, schedule, taken_words
from plumage.llm.packing import best_fit, pack_documents
from plumage.llm.sharding import shard_corpus


def corpus(spark, rows: int = 3000):
    """A third of the rows from one source, a few very long texts, and groups of copies."""
    draw = random.Random(2)
    text = lambda i: ("copy " * 9 if i % 10 == 0 else f"t{i} " * (5000 if i % 500 == 1 else draw.randint(0, 60)))
    return spark.createDataFrame([(i, text(i), "hot" if i % 3 == 0 else f"s{i % 7}", "en") for i in range(rows)],
                                 "doc_id long, text string, source string, lang string")


def test_mix_reaches_its_targets(spark):
    docs = corpus(spark)
    mix = mix_sources(docs, weights=(1, 2, 3), limit=3).cache()
    taken = taken_words(mix).collect()
    sizes, total, target = Counter(), Counter(), {}
    for r in taken:
        sizes[r.source] += r.size
        total[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r.size and r.source_size >= r.size
    assert abs(sum(target.values()) - sum(sizes.values())) < 1e-6 * sum(sizes.values())
    weights = {s: 1 + i % 3 for i, s in enumerate(sorted(sizes))}
    level = max(target[s] / weights[s] for s in sizes)
    for s in sizes:
        assert abs(target[s] - min(3 * sizes[s], level * weights[s])) < 1e-6 * target[s]
        assert total[s] == int(target[s] + 1e-6)
    assert sorted(taken_words(mix_sources(docs.repartition(7))).collect()) == sorted(taken)
    # Any stretch of the schedule holds each source close to its share.
    half = mix.agg(F.max("slot")).first()[0] // 2
    early = {r.source: r.n for r in mix.where(F.col("slot") < half).groupBy("source").agg(F.sum("words").alias("n")).collect()}
    for s in sizes:
        assert abs(early[s] / sum(early.values()) - total[s] / sum(total.values())) < 0.02


def test_schedule_follows_the_golden_ratio(spark):
    """Each slot is looked up one by one; a source without blocks gets none."""
    blocks = {"a": 5, "b": 0, "c": 300, "d": 95}
    got = schedule(spark.createDataFrame(list(blocks.items()), "kind string, blocks long"), 3000).collect()
    ends = np.cumsum(list(blocks.values())) / sum(blocks.values())
    want, used = set(), Counter()
    for slot in range(3000):
        kind = list(blocks)[np.searchsorted(ends, slot * GOLDEN % 1, "right")]
        want.add((kind, used[kind], slot))
        used[kind] += 1
    assert {(r.kind, r.block, r.slot) for r in got} == want and len(got) == 3000


def test_sizes_and_checksums_of_shards(spark):
    texts = ["", None, "é海\U0001f600", "plain", "plain", "x" * 10_000]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], "doc_id long, text string, source string, lang string")
    got = {r.doc_id: (r["size"], r.text_crc32) for r in shard_corpus(docs, 4).collect()}
    assert got == {i: (len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in enumerate(x or "" for x in texts)}


def test_shards_are_even_and_keep_copies_together(spark):
    rows = shard_corpus(corpus(spark), 16).collect()
    load, slots, homes = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        load[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
        homes[r.text_crc32, r["size"]].add(r.shard)
    assert set(load) == set(range(16)) and max(load.values()) < 1.1 * min(load.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, homes.values())) == 1


def test_bins_hold_their_limits_and_all_words(spark):
    docs = corpus(spark)
    packed = pack_documents(docs, word_count(F.col("text")), F.xxhash64("text"), 1000, 4, 700).collect()
    bins, pieces = defaultdict(list), defaultdict(list)
    copies = {r.doc_id for r in docs.where("doc_id % 10 = 0").collect()}
    for r in packed:
        if r.piece is not None:
            bins[r.bin].append(r)
            pieces[r.doc_id].append((r["first"], r.words, r["size"]))
    assert sum(len(own) > 1 and max(Counter(r.source for r in own).values()) <= 4 for own in bins.values()) > 20
    for own in bins.values():
        ends = [0]
        for r in sorted(own, key=lambda r: r.start):
            assert r.start == ends[-1]
            ends.append(r.start + r.words)
        assert ends[-1] <= 1000
        assert sum(r.doc_id in copies for r in own) <= 1
    for own in pieces.values():
        assert sum(w for _, w, _ in own) == own[0][2] and sorted(f for f, _, _ in own)[0] == 0


def test_short_texts_of_one_source_fill_their_bins(spark):
    docs = spark.createDataFrame([(i, "w " * 100, "only") for i in range(4000)], "doc_id long, text string, source string")
    packed = pack_documents(docs, F.lit(100), F.col("doc_id"), 4096)
    fills = sorted(r.words for r in packed.groupBy("bin").agg(F.sum("words").alias("words")).collect())
    assert len(fills) == 100 and fills[1] >= 0.95 * 4096


def test_best_fit_takes_the_tightest_compatible_bin():
    draw = np.random.default_rng(4)
    sizes, sources, clusters = draw.integers(1, 60, 400), draw.integers(0, 5, 400), draw.integers(-1, 60, 400)
    bins, _ = best_fit(sizes, sources, clusters, 100, 3)
    free, held = [], []
    for i in np.lexsort((np.arange(400), clusters, sources, -sizes)):
        fits = [free[b] for b in range(len(free)) if free[b] >= sizes[i]
                and sum(s == sources[i] for s, _ in held[b]) < 3
                and (clusters[i] < 0 or all(c != clusters[i] for _, c in held[b]))]
        b = bins[i]
        if b == len(free):
            assert not fits
            free.append(100)
            held.append([])
        else:
            assert free[b] == min(fits)
        free[b] -= sizes[i]
        held[b].append((sources[i], clusters[i]))
