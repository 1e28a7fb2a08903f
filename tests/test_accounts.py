"""Account questions on small made-up records."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from plumage.operators import accounts
from plumage.plans import catalog
from plumage.plans.oracles import PROFILE_AT_POST_TIME_SQL
from tests.conftest import data_dir


def test_class_terms(spark):
    # Made-up posts: "deal" marks brands, "the" marks nobody.
    rows = [("a", "brand", ["deal", "the", "deal"]), ("a", "brand", ["deal"]), ("b", "brand", ["deal", "the"]),
            ("c", "male", ["the", "goal", ""]), ("d", "male", ["the"]), (None, "male", ["lost"])]
    df = spark.createDataFrame(rows, "handle string, gender string, words array<string>")
    got = [tuple(r) for r in accounts.class_terms(df, {"text": "words"}).orderBy("gender", "rank").collect()]
    assert got == [("text", "brand", 1, "deal", 2, 2, 1.0), ("text", "male", 1, "goal", 1, 1, 0.5)]


def test_accuracy_by_familiarity(spark):
    train = spark.createDataFrame([("a",), ("a",), (None,)], "handle string")
    rows = [("tree", "test", "a", 0.0, 0.0), ("tree", "test", "a", 1.0, 0.0), ("tree", "test", "b", 1.0, 1.0),
            ("tree", "test", None, 1.0, 1.0), ("tree", "train", "a", 1.0, 0.0)]
    df = spark.createDataFrame(rows, "model string, split string, handle string, label double, prediction double")
    got = {r.seen: (r.rows, r.majority_share, r.accuracy)
           for r in accounts.accuracy_by_familiarity(df, train).collect()}
    assert got == {True: (2, 0.5, 0.5), False: (2, 1.0, 1.0)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_profile_at_post_time_matches_sql(spark, folder):
    sf_dir = os.path.join(data_dir(), folder)
    con = duckdb.connect()
    for name in ("profile_records", "profile_arrivals"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{sf_dir}/{name}.parquet'")
    want = con.execute("SELECT * REPLACE (epoch_us(posted_at) AS posted_at, epoch_us(known_at) AS known_at) "
                       f"FROM ({PROFILE_AT_POST_TIME_SQL})").fetchall()
    got = catalog.profile_at_post_time(spark, sf_dir).withColumns(
        {c: F.unix_micros(c) for c in ("posted_at", "known_at")}).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))
    assert sum(r.known_at is not None for r in got) > 100


def test_lookalike_handles(spark):
    """Made-up handles: one inserted, deleted or replaced character makes a pair, two do not."""
    handles = {"shika": 3, "shiza": 1, "shikan": 3, "Shika": 4, "shkia": 1, "aab": 1, "ab": 1, "": 1, "x": 1, "é": 2, None: 1}
    rows = [(f"{h}{i}", h) for h, n in handles.items() for i in range(n)]
    df = spark.createDataFrame([*rows, *rows[:4]], "unit_id string, handle string")
    got = {tuple(r) for r in accounts.lookalike_handles(df).collect()}
    assert got == {("shika", "shiza", 3, 1), ("shika", "shikan", 3, 3), ("Shika", "shika", 4, 3), ("aab", "ab", 1, 1),
                   ("", "x", 1, 1), ("é", "", 2, 1), ("é", "x", 2, 1)}
