"""Periodic runs, shared beginnings and quality rules against direct counting; all texts are made up."""

import random
from collections import defaultdict

import numpy as np
import pytest

from plumage.llm.periodicity import Agreement, collapse_runs
from plumage.llm.threads import ordered_turns, prefix_trie


def test_agreement_of_any_two_places():
    draw = np.random.default_rng(2)
    unit = draw.integers(2, 4, 23)
    words = np.concatenate([draw.integers(2, 4, 300), np.tile(unit, 12), draw.integers(2, 9, 50), [1]])
    i, j = draw.integers(0, len(words), (2, 4000))
    i, j = i[i != j], j[i != j]
    want = [next(k for k in range(len(words)) if max(a, b) + k == len(words) or words[a + k] != words[b + k])
            for a, b in zip(i, j, strict=True)]
    assert Agreement(words).common(i, j).tolist() == want


@pytest.mark.parametrize("exponent", [3, 4, 6])
def test_runs_equal_those_of_direct_comparison(spark, exponent):
    draw = random.Random(exponent)
    texts = []
    for _ in range(200):
        words = []
        for _ in range(draw.randint(0, 5)):
            unit = draw.choices("abc", k=draw.randint(1, 12))
            words += (unit * 12)[:draw.randint(1, 9 * len(unit))]
        texts.append(words)
    df = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    for row in collapse_runs(df, 6, exponent).collect():
        words, want = texts[row.doc_id], {}
        for p in range(1, len(words) // exponent + 1):
            same = [a == b for a, b in zip(words, words[p:])] + [False]
            start = 0
            for i, s in enumerate(same):
                if not s:
                    if i + p - start >= max(6, exponent * p):
                        want.setdefault((start, i + p - start), p)
                    start = i + 1
        assert [tuple(r) for r in row.runs] == sorted((s, n, p) for (s, n), p in want.items())
        dropped = {i for (s, n), p in want.items() for i in range(s + p, s + n)}
        assert row.text == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_trie_with_deep_branches_and_a_long_tail(spark):
    draw = random.Random(9)
    threads = {i: draw.choices("ab", k=draw.randint(1, 12)) for i in range(150)}
    threads |= {i: list("abcabcabc") for i in range(70_000, 200_000, 13_000)}  # equal ones, far apart in their ids
    threads[999] = [str(i) for i in range(300)]
    rows = [(c, i, "user", t) for c, turns in threads.items() for i, t in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    got = {(r.depth, r.conv_id): r for r in prefix_trie(ordered_turns(df)).collect()}
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in threads.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
            if d:
                children[tuple(turns[:d - 1])].add(turns[d - 1])
    assert len(got) == len(members)
    for node, own in members.items():
        row = got[len(node), min(own)]
        assert (row.n_convs, row.n_children) == (len(own), len(children[node]))
        assert row.parent_conv_id == (min(members[node[:-1]]) if node else None)
