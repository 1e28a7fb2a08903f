"""Word sets that mark a class, compared with a search through all sets."""

import random
from itertools import combinations

import pytest

from plumage.operators import wordsets

SCHEMA = "handle string, gender string, words array<string>"


def brute_force(rows, least, percent):
    texts = {(a, g, frozenset(w) - {""}) for a, g, w in rows if a is not None and g is not None and w is not None}
    accounts = {(a, g) for a, g, _ in rows if a is not None and g is not None}
    size = {g: sum(x == g for _, x in accounts) for _, g in accounts}
    def holders(words):
        return {(a, g) for a, g, text in texts if text >= set(words)}
    def share(words, g):
        return sum(x == g for _, x in holders(words)), len(holders(words))
    found = set()
    vocabulary = sorted(set().union(*(t for _, _, t in texts)))
    for words in [*combinations(vocabulary, 2), *combinations(vocabulary, 3)]:
        for g in size:
            k, n = share(words, g)
            parts = [share(p, g) for m in range(1, len(words)) for p in combinations(words, m)]
            if k >= least and 100 * k >= percent * size[g] and all(k * pn > pk * n for pk, pn in parts):
                found.add((g, words, k, n, round(k / n * len(accounts) / size[g], 9)))
    return found


@pytest.mark.parametrize("piece", [wordsets.PIECE, 2])
def test_class_word_sets(spark, monkeypatch, piece):
    """Made-up posts: some words go together in one class only; one account writes most of them."""
    monkeypatch.setattr(wordsets, "PIECE", piece)
    monkeypatch.setattr(wordsets, "SETS", 7)
    monkeypatch.setattr(wordsets, "PIECES_PER_TASK", 15)
    draw = random.Random(4)
    rows = []
    for i in range(240):
        account = "busy" if i % 3 == 0 else f"a{i % 50}"
        gender = ("male", "female", "brand")[0 if account == "busy" else i % 50 % 3]
        words = draw.sample("abcdefgé", draw.randint(0, 4)) + (["x", "y", "z"] if gender == "brand" and i % 2 else [draw.choice("xyz")])
        rows.append((account, gender, [*words, "", words[0]]))
    rows += [*rows[:20], (None, "male", ["x", "y"]), ("n", None, ["x", "y"]), ("n", "male", None), ("m", "male", [])]
    df = spark.createDataFrame(rows, SCHEMA)
    got = wordsets.class_word_sets(df, {"text": "words"}, least=3, percent=20).collect()
    want = brute_force(rows, 3, 20)
    assert {(r.gender, tuple(r.words), r.class_accounts, r.accounts, round(r.lift, 9)) for r in got} == want
    assert len(got) == len(want) and {len(w) for _, w, *_ in want} == {2, 3}


def test_no_rows(spark):
    assert wordsets.class_word_sets(spark.createDataFrame([], SCHEMA), {"text": "words"}).isEmpty()
