"""Bursts of posts and trending words, kept from arrivals that are read in any order."""

import datetime as dt
import os
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from plumage.functions.dates import epoch_millis
from plumage.operators import posts as po
from plumage.streaming.arrivals import posts_stream
from plumage.streaming.common import read_newest_rows
from tests.conftest import data_dir
from tests.test_streaming import _drip


def last_posts(arrivals):
    """``{unit_id: (handle, minute, text)}`` of the last deliveries, worked out row by row."""
    last = {}
    read = arrivals.select("unit_id", "arrived_at", "handle", "tweet_created", "text", epoch_millis("tweet_created").alias("ms"))
    for r in read.collect():
        if r.unit_id not in last or r.arrived_at > last[r.unit_id].arrived_at:
            last[r.unit_id] = r
    return [(r.handle, r.ms // 60_000, r.text) for r in last.values() if r.handle is not None and r.ms]


def brute_bursts(posts, gap=360):
    by_account = defaultdict(list)
    for handle, minute, _ in posts:
        by_account[handle].append(minute)
    out = []
    for handle, minutes in by_account.items():
        minutes.sort()
        start = 0
        for i in range(1, len(minutes) + 1):
            if i == len(minutes) or minutes[i] - minutes[i - 1] > gap:
                out.append((handle, minutes[start], minutes[i - 1], i - start))
                start = i
    return sorted(out)


def brute_trends(posts, limit=10):
    users, totals = defaultdict(set), defaultdict(set)
    for handle, minute, text in posts:
        if text is None:
            continue
        day = dt.date(1970, 1, 1) + dt.timedelta(days=minute // 1440)
        week = day - dt.timedelta(days=day.weekday())
        totals[week].add(handle)
        for word in text:
            users[week, word].add(handle)
    out = []
    for week in totals:
        before = week - dt.timedelta(days=7)
        if before not in totals:
            continue
        rises = []
        for (w, word), have in users.items():
            if w == week:
                m = len(users.get((before, word), ()))
                rise = len(have) - Fraction(len(totals[week]) * m, len(totals[before]))
                if rise > 0:
                    rises.append((-rise, word.encode(), word, len(have), m))
        out += [(week, i + 1, word, n, m, round(float(-rise), 9)) for i, (rise, _, word, n, m) in enumerate(sorted(rises)[:limit])]
    return sorted(out)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_and_repeated_deliveries_give_the_same_reports(spark, scratch, folder):
    arrivals = spark.read.parquet(os.path.join(data_dir(), folder, "profile_arrivals.parquet"))
    # Made-up later deliveries: some posts turn out to belong to another account, or lose their text.
    again = arrivals.where("unit_id % 9 = 0").withColumn("arrived_at", F.expr("arrived_at + interval 900 hours"))
    arrivals = arrivals.unionByName(again.withColumns({
        "handle": F.lit("made_up"), "text": F.when(F.col("unit_id") % 2 == 0, F.col("text"))}))
    src, out, ckpt = (os.path.join(scratch, x) for x in ("src", "out", "ckpt"))
    for _ in _drip(arrivals, src, 3, [F.desc("arrived_at"), "unit_id"]):
        posts_stream(spark, src, arrivals.schema, out, ckpt)
    posts = read_newest_rows(spark, out, "unit_id")

    minute = lambda c: (F.unix_seconds(c) / 60).cast("bigint")
    bursts = po.posting_bursts(posts).select("handle", minute("started_at"), minute("ended_at"), "posts")
    want = last_posts(arrivals)
    assert sorted(map(tuple, bursts.collect())) == brute_bursts(want)

    stop = {w.lower() for w in StopWordsRemover.loadDefaultStopWords("english")}
    lower = {r.text: r.low for r in arrivals.select("text", F.lower("text").alias("low")).distinct().collect()}
    words = lambda text: None if text is None else {
        w for w in re.split(r"[ \t\n\x0b\f\r]", lower[text]) if w and w.lower() not in stop}
    trends = [(*r[:5], round(r.rise, 9)) for r in po.trending_words(posts).collect()]
    assert sorted(trends) == brute_trends([(h, m, words(t)) for h, m, t in want])
    assert trends


def test_a_gap_of_exactly_the_limit_joins(spark):
    at = lambda text: dt.datetime.fromisoformat(f"2024-03-{text}+00:00")
    rows = [("a", at("01T00:00")), ("a", at("01T06:00")), ("a", at("01T12:01")), ("a", at("01T12:01")), (None, at("01T00:00")), ("a", None)]
    posts = spark.createDataFrame(rows, "handle string, posted_at timestamp")
    assert Counter(r.posts for r in po.posting_bursts(posts).collect()) == {2: 2}
    assert po.posting_bursts(posts.limit(0)).isEmpty()
