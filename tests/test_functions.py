"""Per-value rules on hand-made rows: dates, colours, numbers, fills, SQL functions."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plumage.functions.values import to_double
from plumage.functions import dates, values
from plumage.functions.registry import register_functions
from tests.frames import duck

STRICT = [
    ("12/5/13 1:48", (1386208080000, 1, 11, 5, 339)),
    ("10/26/15 12:40", (1445863200000, 12, 9, 2, 299)),
    ("3/15/14 9:00", (1394874000000, 9, 2, 7, 74)),
    ("1/31/15 0:02", (1422662520000, 0, 0, 7, 31)),
    ("1/1/99 0:01", (915148860000, 0, 0, 6, 1)),
    ("2/30/15 10:05", (0, 0, 0, 0, 0)),
    ("10/26/15 12:40:59", (0, 0, 0, 0, 0)),
    ("2015-10-26", (0, 0, 0, 0, 0)),
    (None, (0, 0, 0, 0, 0)),
    ("", (0, 0, 0, 0, 0)),
]
COMPAT = [
    ("12/5/13 1:48", (1480900320000, 1, 11, 2, 340)),
    ("10/26/15 12:40", (1524744600000, 12, 3, 5, 116)),
    ("3/15/14 9:00", (1387098180000, 9, 11, 1, 349)),
    ("1/31/15 0:02", (1425340860000, 0, 2, 3, 62)),
    ("1/1/99 0:01", (915148860000, 0, 0, 6, 1)),
    ("2/30/15 10:05", (1432980120000, 10, 4, 7, 150)),
    ("10/26/15 12:40:59", (1524744600000, 12, 3, 5, 116)),
    ("2015-10-26", (0, 0, 0, 0, 0)),
    (None, (0, 0, 0, 0, 0)),
    ("", (0, 0, 0, 0, 0)),
]


def _features(spark, cases, compat):
    df = spark.createDataFrame([(r,) for r, _ in cases], "raw string")
    parts = dates.calendar_parts(dates.parse_timestamp_ntz("raw", compat))
    names = ("epoch", "hour_of_day", "month_of_year", "day_of_week", "day_of_year")
    out = df.select("raw", *[parts[n].alias(n) for n in names]).collect()
    return {r.raw: tuple(r[n] for n in names) for r in out}


@pytest.mark.parametrize("compat,cases", [(False, STRICT), (True, COMPAT)])
@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_calendar_parts_ignore_session_zone(spark, compat, cases, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        got = _features(spark, cases, compat)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert got == dict(cases)


def test_parse_timestamp_is_utc_instant(spark):
    df = spark.createDataFrame([("12/5/13 1:48",), ("10/26/15 12:40",), ("2/30/15 10:05",)], "raw string")
    out = df.select("raw", F.unix_millis(dates.parse_timestamp("raw")).alias("ms"),
                    F.unix_millis(dates.parse_timestamp("raw", compat=True)).alias("cms")).collect()
    got = {r.raw: (r.ms, r.cms) for r in out}
    assert got["12/5/13 1:48"] == (1386208080000, 1480900320000)
    assert got["2/30/15 10:05"] == (None, 1432980120000)


def test_two_digit_year_window(spark):
    df = spark.createDataFrame([("1/1/39 0:00",), ("1/1/40 0:00",), ("1/1/2039 0:00",)], "raw string")
    years = {r.raw: r.y for r in df.select("raw", F.year(dates.parse_timestamp_ntz("raw")).alias("y")).collect()}
    assert years == {"1/1/39 0:00": 2039, "1/1/40 0:00": 1940, "1/1/2039 0:00": 2039}


COLOURS = [("08C2C2", 574146), ("ffffff", 16777215), ("84B4", 33972), ("+1A", 26), ("-1A", -26),
           ("000000000FF", 255), ("7FFFFFFF", 2147483647), ("-80000000", -2147483648),
           ("80000000", 0), ("FFFFFFFFFFFFFFFFFF", 0), ("#FFFFFF", 0), ("12G4", 0),
           ("2.21E+09", 0), (" FF", 0), ("FF\n", 0), ("0", 0), ("", 0), (None, 0)]


def test_hex_to_int(spark):
    df = spark.createDataFrame(COLOURS, "raw string, want int")
    bad = df.where(values.hex_to_int("raw") != F.col("want")).collect()
    assert bad == []


NUMBERS = [("42", 42.0), ("-1", -1.0), ("1.2E+05", 120000.0), (".5", 0.5), ("42d", 42.0),
           (" 42", 42.0), ("n/a", None), ("12,345", None), ("", None), ("0x1F", None), (None, None)]


def test_tolerant_cast(spark):
    df = spark.createDataFrame([(r,) for r, _ in NUMBERS], "raw string")
    got = {r.raw: r.v for r in df.select("raw", values.to_double("raw").alias("v")).collect()}
    assert got == dict(NUMBERS)
    special = spark.createDataFrame([("NaN",), ("-nan",), ("Infinity",), ("-inf",)], "raw string")
    vals = [r.v for r in special.select(values.to_double("raw").alias("v")).collect()]
    assert vals[0] != vals[0] and vals[1] != vals[1]
    assert vals[2:] == [float("inf"), float("-inf")]


def test_fill_missing_keeps_white_space(spark):
    df = spark.createDataFrame([(None,), ("",), ("  ",), ("London ",), ("London",)], "raw string")
    got = [r.f for r in df.select(values.fill_missing("raw").alias("f")).collect()]
    assert got == ["Empty", "Empty", "  ", "London ", "London"]


def test_sql_functions_equal_column_functions(spark):
    register_functions(spark, prefix="t_")
    texts = [r for r, _ in STRICT] + [c for c, _ in COLOURS]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    df.createOrReplaceTempView("texts_under_test")
    via_sql = spark.sql("SELECT s, t_fill_missing(s) a, t_hex_to_int(s) b, t_epoch_millis(s) c, "
                        "t_hour_of_day(s) d, t_month_index(s) e, t_day_of_week(s) f, "
                        "t_day_of_year(s) g FROM texts_under_test")
    via_cols = df.select("s", values.fill_missing("s").alias("a"), values.hex_to_int("s").alias("b"),
                         dates.epoch_millis("s").alias("c"), dates.hour_of_day("s").alias("d"),
                         dates.month_index("s").alias("e"), dates.day_of_week("s").alias("f"),
                         dates.day_of_year("s").alias("g"))
    assert via_sql.exceptAll(via_cols).count() == 0
    assert via_cols.exceptAll(via_sql).count() == 0


def test_no_python_in_cleaning_plan(spark, sf001):
    from plumage.plans.catalog import cleaned
    plan = cleaned(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [In(gender" in plan


def test_duck_helper_sees_tables(sf001):
    assert duck(sf001, "SELECT count(*) AS n FROM profile_records").n[0] > 0


def test_comparator_detects_a_difference(spark, sf001):
    from plumage.plans import catalog
    from tests.frames import assert_same
    with pytest.raises(AssertionError):
        assert_same(catalog.keep_labels(spark, sf001), sf001,
                    "SELECT unit_id, gender FROM profile_records WHERE gender = 'male'")


def test_date_helpers_return_dates(spark):
    ts = spark.createDataFrame([("12/5/13 1:48",)], "raw string").select(
        dates.parse_timestamp_ntz("raw").alias("t")).first().t
    assert ts == dt.datetime(2013, 12, 5, 1, 48)


def test_only_decimal_numbers_are_cast(spark):
    texts = ["0x1p3", "0x1F", "\t-nan", " 42d ", ".5", "5.", "-Infinity", "1e", "12,345", "", "."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(to_double("t").alias("v")).collect()]
    assert got[2] != got[2]
    assert got[:2] + got[3:] == [None, None, 42.0, 0.5, 5.0, float("-inf"), None, None, None, None]
