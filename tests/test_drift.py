"""Drift of model inputs, renewed models and classes of accounts."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from plumage.operators import text as tx
from plumage.operators.cleaning import clean_profiles
from plumage.operators.drift import ORDERED, feature_drift
from plumage.operators.models import score
from plumage.operators.split import hash_split, train_rows
from plumage.plans import catalog
from plumage.streaming.arrivals import ArrivalScorer, current_profiles
from tests.conftest import data_dir


def shares(values) -> dict:
    counts = Counter()
    for value, n in values:
        counts[value] += n
    return {v: n / sum(counts.values()) for v, n in counts.items()}


def brute_drift(old: dict, new: dict, ordered: bool) -> float:
    apart = [old.get(v, 0) - new.get(v, 0) for v in sorted({*old, *new})]
    return max(abs(sum(apart[:i + 1])) for i in range(len(apart))) if ordered else sum(map(abs, apart)) / 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_is_near_the_exact_one(spark, folder):
    sf_dir = os.path.join(data_dir(), folder)
    sets = (train_rows(hash_split(catalog.cleaned(spark, sf_dir))),
            current_profiles(spark.read.parquet(f"{sf_dir}/profile_arrivals.parquet")))
    rows = [df.collect() for df in sets]
    words = [tx.bucket_rows(tx.term_counts(df), {"text": "text_tf", "description": "description_tf"}).collect() for df in sets]
    got = {r.feature: r for r in feature_drift(*sets).collect()}
    assert len(got) == 16
    for name, r in got.items():
        if name in ("text", "description"):
            values = [shares((w.bucket, w.tf) for w in own if w.source == name) for own in words]
        else:
            values = [shares((row[name], 1) for row in own) for own in rows]
        assert abs(r.drift - brute_drift(*values, name in ORDERED)) < 0.01, name
        assert (r.training_rows, r.arrival_rows) == tuple(map(len, rows))


def test_drift_of_equal_and_of_empty_sets(spark, sf0001):
    clean = catalog.cleaned(spark, sf0001).cache()
    assert all(r.drift < 0.01 for r in feature_drift(clean, clean).collect())
    empty = feature_drift(clean, clean.limit(0)).collect()
    assert len(empty) == 16 and all((r.arrival_rows, r.drift) == (0, None) for r in empty)


def test_accounts_get_the_class_of_their_records(spark, sf0001, scratch):
    got = {r.handle: r for r in catalog.classify_accounts(spark, sf0001, scratch).collect()}
    scorer = ArrivalScorer.load(f"{scratch}/model")
    records = spark.read.parquet(f"{sf0001}/profile_records.parquet").withColumn("gender", F.lit("male"))
    clean = clean_profiles(records.where("handle is not null"), passthrough=("handle",)).dropDuplicates(["unit_id"])
    by_account = defaultdict(list)
    for r in score(scorer.tree, scorer.features.transform(clean), scorer.labels, ("handle",)).collect():
        by_account[r.handle].append(r.probability[:3])
    assert set(got) == set(by_account)
    for handle, rows in by_account.items():
        means = [round(sum(p[i] for p in rows) / len(rows), 12) for i in range(3)]
        best = means.index(max(means))
        r = got[handle]
        assert (r.records, r.predicted_label) == (len(rows), scorer.labels[best])
        assert r.confidence == pytest.approx(means[best])
        assert r.agreement == pytest.approx(sum(p.index(max(p)) == best for p in rows) / len(rows))
