"""Languages, quality, licenses and vector search: held-out accuracy and brute force."""

import re
from collections import Counter, defaultdict
from math import exp, inf, log2

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from plumage.llm import queries
from plumage.llm.language import learn_languages, predict_languages
from plumage.llm.licenses import NOTICES, patience, scan_licenses
from plumage.llm.quality import STATISTICS, add_statistics, rule_score
from plumage.llm.search import largest_products


def test_language_of_held_out_documents(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    found = queries.document_languages(spark, sf001).join(truth, "doc_id").where("held_out and lang_pred <> 'und'")
    right, rows = found.where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 100 and right > 0.97


def test_quality_of_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    rows = queries.document_quality(spark, sf001).join(labels, "doc_id").where("held_out").select("quality", "score").collect()
    good, bad = ([r.score for r in rows if r.quality == q] for q in (1, 0))
    above = np.mean([[(g > b) + (g == b) / 2 for b in bad] for g in good])
    assert len(rows) > 30 and above > 0.8
    assert all(0 <= r.score <= 1 for r in rows)


def test_patience_matches_rise_on_both_sides():
    a, b = list("xabcyydefz"), list("abcqdefw")
    pairs = patience(a, b)
    assert [a[i] for i, _ in pairs] == [b[j] for _, j in pairs] == list("abcdef")
    assert pairs == sorted(pairs) and len({j for _, j in pairs}) == len(pairs)


def test_license_notices(spark):
    # Made-up texts around known notices, one of them with changed words.
    rows = [(i, f"Some text, {notice.upper()}; and more.", name) for i, (name, notice) in enumerate(NOTICES)]
    rows += [(50, "All about the license of a driver under version control.", None),
             (51, "filler " * 50_000 + "Permission is hereby given, free of charge, to any person obtaining a copy of this "
              "program and associated documentation files, to deal in the Software without restriction", "MIT")]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, name string")).collect()
    got = {r.doc_id: [x.license for x in r.licenses] for r in found}
    assert got == {i: [name] if name else [] for i, _, name in rows}


def test_licenses_that_differ_in_a_word(spark):
    """Made-up notices, alone and after similar ones."""
    rows = [("Licensed under CC BY-SA 4.0. Some words between the two. Licensed under CC BY 4.0", ["CC-BY-4.0", "CC-BY-SA-4.0"]),
            ("Licensed under CC BY-SA 4.0. Licensed under CC BY 4.0.", ["CC-BY-4.0", "CC-BY-SA-4.0"]),
            ("Licensed under the Mozilla Public License, Version 2.0", ["MPL-2.0"]),
            ("Released under the BSD License", ["BSD"]), ("Licensed under the MIT license.", ["MIT"]),
            ("This work is licensed under the GNU General Public License, version 2", ["GPL-2.0"]),
            ("This work is licensed under the GNU General Public License v3", ["GPL"]),
            ("This work is licensed under the GNU Lesser General Public License, version 3", ["LGPL-3.0"]),
            ("Released under the Imaginary License", []), ("Licensed under CC BY 3.0", ["CC-BY-3.0"])]
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(rows)], "doc_id long, text string")
    got = {r.doc_id: [x.license for x in r.licenses] for r in scan_licenses(df).collect()}
    assert got == {i: names for i, (_, names) in enumerate(rows)}


def test_largest_products(spark):
    draw = np.random.default_rng(6)
    vectors = draw.integers(-50, 50, (700, 8))
    vectors[100:300] = vectors[0]  # many equal vectors, so scores tie
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, vector array<long>")
    got = largest_products(df, df.where("vec_id % 20 = 0"), 5, shard_rows=100, block_rows=10).collect()
    want = []
    for q in range(0, 700, 20):
        best = sorted((-int(vectors[q] @ vectors[i]), i) for i in range(700) if i != q)[:5]
        want += [(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)]
    assert sorted(map(tuple, got)) == want


def test_a_language_of_few_large_documents_is_learnt(spark):
    """Made-up texts: a sample of a thousandth would miss each of the two."""
    rows = [(1, "the cat is on the table " * 500, "en"), (2, "le chat est sur la table " * 500, "fr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = predict_languages(docs, learn_languages(docs, sample_bytes=12)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {1: "en", 2: "fr"}


def code_length(text: bytes, samples: list[bytes], order: int = 3) -> float:
    """The bits of a text, byte by byte, under contexts counted in the samples."""
    seen = defaultdict(Counter)
    for sample in samples:
        padded = b"\n" * order + sample
        for i in range(order, len(padded)):
            for k in range(order + 1):
                seen[padded[i - k:i]][padded[i]] += 1
    padded, bits = b"\n" * order + text, 0.0
    for i in range(order, len(padded)):
        for k in range(order, -1, -1):
            counts = seen.get(padded[i - k:i])
            if counts and padded[i] in counts:
                bits += log2((counts.total() + len(counts)) / counts[padded[i]])
                break
            bits += log2((counts.total() + len(counts)) / len(counts)) if counts else 0
        else:
            bits += 8
    return bits


def test_code_lengths_equal_a_walk_through_the_bytes(spark):
    rows = [(1, "the cat sat on the mat", "en"), (2, "The cap, the hat", "en"), (3, "le chat est là", "fr"), (4, "ça va, le chat?", "fr"),
            (5, "", "fr"), (6, None, "fr"), (7, "no language", None)]
    trees = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [t.encode() for t in ("the chat", "là-bas", "", "q", "the cat sat on the mat", "\n\nthe \U0001f600")]
    want = [[code_length(t, [x.lower().encode() for _, x, lang in rows if lang == own and x]) for own in ("en", "fr")] for t in texts]
    assert trees.languages == ["en", "fr"]
    assert trees.text_bits(texts) == pytest.approx(np.array(want))


def test_text_statistics_and_rules(spark):
    """Each statistic is counted anew, and a score of two made-up rules worked out from them."""
    texts = ["A plain line.\nA plain line.\n", "SALE 50% off!!! $$$ 1 2 3", "élan Été 海 x", "", None, " \t\n ", "one", "a a a a\x0bb"]
    rules = {(("digits", -inf, 0.1),): 1.5, (("symbols", 0.0, 0.2), ("words", 2.0, inf)): -2.0}
    df = add_statistics(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    got = {r.doc_id: r for r in df.select("doc_id", *STATISTICS, rule_score(0.25, rules).alias("score")).collect()}
    for i, text in enumerate(t or "" for t in texts):
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), text.split("\n")
        share = lambda part, whole: part / whole if whole else 0.0
        count = lambda pattern: share(len(regex.findall(pattern, text)), len(text))
        want = [len(words), share(len(text), len(words)), count(r"[^\p{L}\p{N}\x20\x09-\x0D]"), count(r"\p{N}"), count(r"\p{Lu}"),
                share(len(set(words)), len(words)), share(len(set(lines)), len(lines))]
        assert [got[i][name] for name in STATISTICS] == pytest.approx(want), text
        total = 0.25 + 1.5 * (want[3] <= 0.1) - 2.0 * (0 < want[2] <= 0.2 and want[0] > 2)
        assert got[i].score == pytest.approx(1 / (1 + exp(-total)))
