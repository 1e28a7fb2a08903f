"""Tokens, stop words, hashed buckets, IDF weights, dictionaries and the feature layout."""

import math

import pytest
from pyspark.sql import functions as F

from plumage.operators import dictionary as dic
from plumage.operators import text as tx
from plumage.operators.features import FeatureSpec, fit_features
from plumage.plans import catalog, jobs
from plumage.session import run_folder


def _tf(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "unit_id long, text string")
    for stage in tx.term_frequency_stages("text"):
        df = stage.transform(df)
    return df


def test_tokens_and_stop_words(spark):
    got = _tf(spark, ["The  Cat, sat ", "one<br>two THE the.", "", "   "]).orderBy("unit_id").collect()
    assert [list(r.text_tokens) for r in got] == [
        ["the", "", "cat,", "sat"], ["one<br>two", "the", "the."], [""], []]
    assert [list(r.text_words) for r in got] == [["", "cat,", "sat"], ["one<br>two", "the."], [""], []]
    assert len(tx.StopWordsRemover.loadDefaultStopWords("english")) == 181


def test_buckets(spark):
    df = spark.createDataFrame([(0, ["", "cat", "data", "spark", "café", "cat"])], "unit_id long, w array<string>")
    df = tx.HashingTF(inputCol="w", outputCol="tf", numFeatures=1000).transform(df)
    got = {r.bucket: r.tf for r in tx.bucket_rows(df, {"text": "tf"}).collect()}
    assert got == {372: 1.0, 451: 2.0, 695: 1.0, 286: 1.0, 61: 1.0}


def test_idf_weights(spark):
    df = spark.createDataFrame([(0, "data data cat"), (1, "data spark"), (2, "data")],
                               "unit_id long, text string")
    model = tx.fit_text_features(df, sources=("text",))
    weights = {r.bucket: (r.doc_freq, r.weight) for r in tx.idf_table(model, spark, ("text",)).collect()}
    assert weights[695] == (3, 0.0)
    assert weights[451][0] == 1 and math.isclose(weights[451][1], math.log(2))
    assert math.isclose(weights[0][1], math.log(4))
    assert len(weights) == 1000


def test_dictionary_order_and_unknown(spark):
    df = spark.createDataFrame([(v,) for v in "b b c c a d d d".split()], "v string")
    d = dic.fit_dictionary(df, "v")
    levels = dic.dictionary_levels(d)
    assert levels == ["d", "b", "c", "a"]
    probe = spark.createDataFrame([("d",), ("a",), ("zzz",), (None,)], "v string")
    got = [r.i for r in dic.index_column(probe, "v", d, "i").collect()]
    assert sorted(got) == [0.0, 3.0, 4.0, 4.0]


def test_bins_check_fails_clearly(spark):
    df = spark.createDataFrame([(str(i),) for i in range(20)], "tz string")
    check = dic.category_bins_check(df, ["tz"], max_bins=10)
    row = check.first()
    assert (row.levels, row.categories, row.bins, row.ok) == (20, 21, 10, False)
    with pytest.raises(ValueError, match="bin limit"):
        dic.ensure_category_bins(check)


def test_decode_rejects_unknown_index(spark):
    df = spark.createDataFrame([(0.0,), (2.0,)], "prediction double")
    assert [r.p for r in dic.decode_label(df, ["female", "male", "brand"], output="p").collect()] == [
        "female", "brand"]
    bad = spark.createDataFrame([(3.0,)], "prediction double")
    with pytest.raises(Exception, match="outside the label dictionary"):
        dic.decode_label(bad, ["female", "male", "brand"]).collect()


def test_feature_layout(spark, sf0001):
    mi = jobs.prepare_model_input(catalog.cleaned(spark, sf0001), run_folder(spark, "layout"))
    spec = FeatureSpec()
    assert spec.width == 2014
    row = mi.rows.select("features").first().features
    assert row.size == 2014
    attrs = mi.rows.schema["features"].metadata["ml_attr"]["attrs"]
    nominal = attrs["nominal"]
    assert [a["idx"] for a in nominal] == [2003]
    assert len(nominal[0]["vals"]) == len(mi.fitted.levels) + 1
    clean = catalog.cleaned(spark, sf0001)
    first = clean.join(mi.rows, "unit_id").select("link_color", "sidebar_color", "tweet_count",
                                                  "tweet_created_epoch", "account_created_day_of_week",
                                                  "features").first()
    v = first.features.toArray()
    assert (v[0], v[1], v[2]) == (first.link_color, first.sidebar_color, first.tweet_count)
    assert v[2007] == first.tweet_created_epoch and v[2013] == first.account_created_day_of_week


def test_test_rows_do_not_change_fitted_weights(spark, sf0001):
    clean = catalog.cleaned(spark, sf0001)
    rows = jobs.split_rows(clean, run_folder(spark, "weights"))
    train = rows.where(F.col("split") == "train")
    a = fit_features(rows, train).idf_weights()
    changed = rows.withColumn("text", F.when(F.col("split") == "test", F.lit("zebra quagga"))
                              .otherwise(F.col("text")))
    b = fit_features(changed, changed.where(F.col("split") == "train")).idf_weights()
    assert a.exceptAll(b).count() == 0


def test_bins_check_from_dictionary_matches_direct_check(spark, sf001):
    rows = catalog.cleaned(spark, sf001)
    direct = dic.category_bins_check(rows, ["user_timezone"]).collect()
    via = dic.bins_check_from_dictionary(dic.fit_dictionary(rows, "user_timezone"),
                                         "user_timezone").collect()
    assert [tuple(r) for r in direct] == [tuple(r) for r in via]
    small = spark.createDataFrame([(str(i),) for i in range(20)], "tz string")
    row = dic.bins_check_from_dictionary(dic.fit_dictionary(small, "tz"), "tz", 10).first()
    assert (row.levels, row.categories, row.bins, row.ok) == (20, 21, 10, False)


def test_lower_case_ignores_the_machine_locale(spark):
    locale = spark._jvm.java.util.Locale
    before = locale.getDefault()
    locale.setDefault(locale.forLanguageTag("tr-TR"))
    try:
        df = spark.createDataFrame([("I TITLE",)], "text string")
        assert tx.term_counts(df, ("text",)).first().text_tokens == ["i", "title"]
    finally:
        locale.setDefault(before)


def test_dictionary_of_many_levels(spark):
    levels = 150_000
    df = spark.range(levels).selectExpr("format_string('%06d', id) AS v")
    indexed = dic.index_column(df, "v", dic.fit_dictionary(df, "v"), "i")
    assert indexed.where("i = CAST(v AS INT)").count() == levels
