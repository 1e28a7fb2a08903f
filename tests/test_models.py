"""Training, scoring, splits and whole-job invariants on the smallest tables."""

import math

from pyspark.sql import functions as F

from plumage.operators import models as md
from plumage.operators.split import hash_split, random_split
from plumage.plans import catalog, jobs
from plumage.session import run_folder


def test_hash_split_ignores_partitioning(spark, sf001):
    clean = catalog.cleaned(spark, sf001)
    a = hash_split(clean).select("unit_id", "split")
    b = hash_split(clean.repartition(3)).select("unit_id", "split")
    assert a.exceptAll(b).count() == 0
    copies = a.groupBy("unit_id").agg(F.countDistinct("split").alias("n")).where("n > 1")
    assert copies.count() == 0


def test_random_split_covers_and_repeats(spark, sf001):
    clean = spark.read.parquet(f"{sf001}/profile_records.parquet")
    a = random_split(clean).select("unit_id", "split")
    b = random_split(clean).select("unit_id", "split")
    n = clean.count()
    share = a.where("split = 'train'").count() / n
    assert abs(share - 0.7) <= 4 * math.sqrt(0.21 / n)
    assert a.count() == n and a.exceptAll(b).count() == 0


def test_tree_and_forest(spark, sf0001):
    mi = jobs.prepare_model_input(catalog.cleaned(spark, sf0001), run_folder(spark, "models"))
    models = jobs.fit_models(mi, forest_min_instances=5)
    tree = models["decision_tree"]
    assert tree.depth <= 5 and tree.numClasses == 4 and tree.numFeatures == 2014
    scored = md.score(tree, mi.rows, mi.fitted.labels, ("unit_id", "split", "label"))
    assert scored.count() == mi.rows.count()
    bad = scored.where(F.abs(F.aggregate("probability", F.lit(0.0), lambda a, x: a + x) - 1) > 1e-9)
    assert bad.count() == 0
    assert scored.where(F.col("prediction") >= 3).count() == 0
    again = md.score(jobs.fit_models(mi, ("decision_tree",))["decision_tree"], mi.rows,
                     mi.fitted.labels, ("unit_id", "split", "label"))
    assert scored.exceptAll(again).count() == 0
    preds = jobs.predictions(models, mi)
    assert preds.count() == 2 * mi.rows.count()


def test_training_rows_are_dealt_out_to_tasks_of_bounded_size(spark):
    rows = spark.range(1000).coalesce(1).select(
        F.col("id").alias("unit_id"), (F.col("id") % 3).cast("double").alias("label"), F.col("id").alias("features"))
    dealt = md.training_rows(rows, most=100)
    sizes = [r[0] for r in dealt.groupBy(F.spark_partition_id()).count().select("count").collect()]
    assert len(sizes) == 10 and max(sizes) <= 110
    assert dealt.exceptAll(rows.select("label", "features")).count() == 0 and dealt.count() == 1000
    assert md.training_rows(rows, most=1000).rdd.getNumPartitions() == 1


def test_train_and_compare_report(spark, sf0001):
    report = catalog.train_and_compare(spark, sf0001).collect()
    assert {(r.model, r.split) for r in report} == {
        (m, s) for m in ("decision_tree", "random_forest") for s in ("train", "test")}
    rows = {r.split: r.rows for r in report}
    clean = catalog.cleaned(spark, sf0001)
    assert rows["train"] == hash_split(clean).where("split = 'train'").count()
    for r in report:
        assert 0 <= r.weighted_f1 <= 1 and 0 <= r.weighted_precision <= 1
        assert math.isclose(r.weighted_recall, r.accuracy)


def test_feature_importances(spark, sf0001):
    out = catalog.feature_importances(spark, sf0001).collect()
    assert {r.model for r in out} <= {"decision_tree", "random_forest"}
    for model in {r.model for r in out}:
        total = sum(r.importance for r in out if r.model == model)
        assert abs(total - 1.0) < 1e-9
    assert all(0 <= r.slot < 2014 for r in out)


def test_no_python_in_model_plans(spark, sf0001):
    mi = jobs.prepare_model_input(catalog.cleaned(spark, sf0001), run_folder(spark, "plans"))
    models = jobs.fit_models(mi, forest_min_instances=5)
    frames = [mi.fitted.transform(mi.split_rows), jobs.predictions(models, mi),
              catalog.tf_idf(spark, sf0001), catalog.csv_scan(spark, sf0001)]
    for df in frames:
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(p in plan for p in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython",
                                           "MapInPandas", "FlatMapGroupsInPandas"))
