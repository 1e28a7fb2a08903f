"""Near duplicates, repeated lines and fingerprints against brute force; all texts are made up."""

import hashlib
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from plumage.llm.common import join_marks, marks
from plumage.llm.components import components
from plumage.llm.dartminhash import dart_signatures
from plumage.llm.fingerprints import BITS, compare_neighbours, count_close
from plumage.llm.lines import drop_repeated_lines
from plumage.llm.neardup import near_duplicates


def texts(seed: int = 7) -> list[str]:
    """Random texts, each with copies in which more and more words differ."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    found = []
    for _ in range(12):
        own = draw.choices(words, k=draw.randint(6, 300))
        for changes in (0, 0, 1, 2, 4, 8):
            copy = list(own)
            for _ in range(changes):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            found.append(" ".join(copy))
    return found


def assert_classes(spark, docs: list[str]) -> None:
    """The classes of the texts equal those found by comparing all with all."""
    runs = [{tuple(t.split()[i:i + 5]) for i in range(max(1, len(t.split()) - 4))} for t in docs]
    parent = list(range(len(docs)))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return i
    for a, b in combinations(range(len(docs)), 2):
        if len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    got = {r.doc_id: (r.text_id, r.class_id) for r in near_duplicates(df).collect()}
    assert got == {i: (docs.index(t), root(i)) for i, t in enumerate(docs)}


def test_near_duplicate_classes(spark):
    assert_classes(spark, texts())


def test_texts_that_share_their_buckets_with_dissimilar_ones(spark):
    """Made-up texts around one that is a little too far from most of them."""
    draw = random.Random(3)
    own = [f"w{i}" for i in range(200)]
    docs = []
    for i in range(60):
        copy = list(own)
        for place in draw.sample(range(200), 2 + i % 5):
            copy[place] = f"x{draw.randrange(10**6)}"
        docs.append(" ".join(copy))
    assert_classes(spark, docs)


def test_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(1)
    ids = draw.integers(0, 1 << 63, 60).astype(np.uint64)
    a, b = draw.random(60) * 3, draw.random(60) * 3
    found = dart_signatures(np.concatenate([ids, ids]), np.array([60, 60]), 8192, np.concatenate([a, b]))
    assert abs((found[0] == found[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.03


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 50), (50, 75), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 50: 50, 75: 50, 100: 50}


def without_repeats(docs: list[str]) -> list[str]:
    """Line by line: cut the lines of every window of three that came before."""
    seen, kept = set(), []
    for text in docs:
        lines = text.split("\n")
        solid = [i for i, line in enumerate(lines) if line.strip(" \t")]
        gone = set()
        for place in zip(solid, solid[1:], solid[2:]):
            window = tuple(lines[i].strip(" \t") for i in place)
            if window in seen:
                gone.update(place)
            seen.add(window)
        kept.append("\n".join(line for i, line in enumerate(lines) if i not in gone))
    return kept


def test_repeated_lines(spark):
    draw = random.Random(3)
    docs = ["\n".join(draw.choices(["a", "b", " a", "c\t", "", "d"], k=draw.randint(0, 25))) for _ in range(60)]
    docs = list(dict.fromkeys(docs))
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    got = drop_repeated_lines(df, least_bytes=1).orderBy("doc_id").collect()
    assert [r.text for r in got] == without_repeats(docs)
    assert sum(r.removed_lines for r in got) > 50


def test_repeated_sentences_inside_lines(spark):
    """Made-up texts that share a passage which starts and ends inside lines."""
    passage = 'The sea was calm. "Who is there?" Nobody knew!'
    docs = [f"One tale. {passage} It ends.", f"Another tale. {passage} \nIt goes on.  Then it stops. ",
            f"{passage}\nLast line.", "海很平静。没有人来。他走了。完", "她说。海很平静。没有人来。他走了。"]
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    got = drop_repeated_lines(df).orderBy("doc_id").collect()
    assert [r.text for r in got] == [docs[0], "Another tale.\nIt goes on.  Then it stops. ", "Last line.", docs[3], "她说。"]
    assert [r.removed_lines for r in got] == [0, 3, 3, 0, 3]


def test_code_and_lists_stay_whole(spark):
    """Made-up functions with equal ends, and lists with equal numbers."""
    docs = ["def f() {\n  if (a) {\n    while (b) {\n      go(1);\n    }\n  }\n}", "List 1. 2. 3. 4. 5. end",
            "def g() {\n  if (c) {\n    while (d) {\n      stop(2);\n    }\n  }\n}", "Other list 1. 2. 3. 4. 5. done"]
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    assert [r.text for r in drop_repeated_lines(df).orderBy("doc_id").collect()] == docs


def test_marks_part_rows_without_losing_a_partner(spark):
    rows, own = spark.range(3000), F.xxhash64("id")
    marked = marks(rows.where("id % 7 = 0").select(own))
    some, others = ({r.id for r in join_marks(rows, own, marked, how).collect()} for how in ("left_semi", "left_anti"))
    assert some | others == set(range(3000)) and not some & others
    assert set(range(0, 3000, 7)) <= some and len(some) < 450


def test_texts_without_repeats_are_not_moved(spark):
    """Made-up texts, of which only the last two of each partition hold a repeated passage."""
    passage = "\n".join(["It was a dark and stormy night", "the rain fell in torrents", "except at times"])
    text = F.when(F.col("id") % 20 < 18, F.concat(F.lit("Text "), "id")).otherwise(F.concat("id", F.lit(f"\n{passage}")))
    docs = spark.range(0, 60, 1, 3).select(F.col("id").alias("doc_id"), text.alias("text"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        rows = drop_repeated_lines(docs).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sum(r.removed_lines for r in rows) == 15 and len(rows) == 60
    tasks = [{r.task for r in rows if r.doc_id // 20 == part and r.doc_id % 20 < 18} for part in range(3)]
    assert [len(t) for t in tasks] == [1, 1, 1] and len(set.union(*tasks)) == 3


def test_fingerprints_of_neighbours(spark):
    docs = [*texts(), "", "ünï \U0001f600"]
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: r for r in compare_neighbours(df).collect()}
    for i, text in enumerate(docs):
        after, half = docs[(i + 1) % len(docs)], len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        bits = [bin(int(got[i].fingerprint, 16) ^ int(x, 16)).count("1")
                for x in (got[i].edited_fingerprint, got[(i + 1) % len(docs)].fingerprint)]
        assert [got[i].near_edited, got[i].near_next] == [1 - b / BITS for b in bits]
        assert got[docs.index(text)].fingerprint == got[i].fingerprint


@pytest.mark.parametrize("radius", [7, 2])
def test_close_fingerprints(spark, radius):
    draw = random.Random(5)
    prints = []
    for _ in range(20):
        own = draw.getrandbits(BITS)
        prints += [own, *[own ^ sum(1 << b for b in draw.sample(range(BITS), n)) for n in (1, 2, 3, 5, 7, 8, 12)]]
    hot = draw.getrandbits(BITS - 32)  # many that agree in all blocks but one
    prints += [hot + (1 << BITS - 32 + i % 32) for i in range(40)]
    prints += prints[:5]
    rows = [(i, f"{p:064x}") for i, p in enumerate(prints)]
    want = {name: sum((p ^ int(name, 16)).bit_count() <= radius for p in prints) - 1 for i, name in rows if i % 3 == 0}
    df = spark.createDataFrame([*rows, (999, None)], "doc_id long, fingerprint string").repartition(3)
    got = count_close(df, F.col("doc_id") % 3 == 0, radius).collect()
    assert {r.fingerprint: r.close for r in got} == want and len(got) == len(want)
    assert count_close(df.limit(0), F.lit(True)).isEmpty()
