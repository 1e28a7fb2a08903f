"""Metrics from confusion counts, checked by hand and against MLlib's evaluator."""

import math

import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from plumage.operators import evaluation as ev

# (label, prediction) pairs of a made-up three-class table.
PAIRS = ([(0.0, 0.0)] * 3 + [(0.0, 1.0)] + [(1.0, 0.0)] + [(1.0, 1.0)] * 2
         + [(2.0, 0.0)] + [(2.0, 1.0)] * 2)


@pytest.fixture()
def preds(spark):
    rows = [("m", "test", l, p) for l, p in PAIRS]
    return spark.createDataFrame(rows, "model string, split string, label double, prediction double")


def test_hand_computed(preds):
    r = ev.model_report(preds).first()
    assert r.rows == 10
    assert math.isclose(r.weighted_f1, 0.4166666, abs_tol=1e-6)
    assert math.isclose(r.weighted_precision, 0.36, abs_tol=1e-9)
    assert r.weighted_recall == r.accuracy == 0.5
    cells = ev.confusion_counts(preds).count()
    assert cells == 6


def test_never_predicted_class(preds):
    per = {r.label: r for r in ev.per_class_metrics(ev.confusion_counts(preds)).collect()}
    assert per[2.0].precision == 0.0 and per[2.0].predicted == 0 and per[2.0].support == 3


def test_against_mllib(spark, sf001):
    preds = spark.read.parquet(f"{sf001}/predictions.parquet")
    report = {(r.model, r.split): r for r in ev.model_report(preds).collect()}
    for (model, split), r in report.items():
        part = preds.where((F.col("model") == model) & (F.col("split") == split))
        for name, value in (("f1", r.weighted_f1), ("weightedPrecision", r.weighted_precision),
                            ("weightedRecall", r.weighted_recall), ("accuracy", r.accuracy)):
            want = MulticlassClassificationEvaluator(metricName=name).evaluate(part)
            assert math.isclose(value, want, abs_tol=1e-9), (model, split, name)


def test_counts_sum_to_rows(spark, sf001):
    preds = spark.read.parquet(f"{sf001}/predictions.parquet")
    conf = ev.confusion_counts(preds)
    assert conf.agg(F.sum("count")).first()[0] == preds.count()


def test_majority_and_gap(preds):
    base = ev.majority_baseline(ev.confusion_counts(preds)).first()
    assert (base.majority_label, base.majority_share, base.accuracy) == (0.0, 0.4, 0.5)
    assert math.isclose(base.lift, 0.1)
