"""Order-insensitive comparison of Spark and DuckDB results."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

TABLES = ("profile_records", "profile_arrivals", "export_lines", "predictions",
          "scored_probabilities")


def _value(v):
    if v is None:
        return None
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return "nan"
        return round(float(v), 6) + 0.0
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_value(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    return v


def rows(pdf: pd.DataFrame) -> Counter:
    out = Counter()
    for rec in pdf.itertuples(index=False, name=None):
        out[tuple(_value(None if (not isinstance(x, (list, tuple, np.ndarray)) and pd.isna(x)
                                  and not isinstance(x, float)) else x) for x in rec)] += 1
    return out


def duck(sf_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{sf_dir}/{t}.parquet'")
    return con.execute(sql).df()


def assert_same(spark_df, sf_dir: str, sql: str) -> None:
    expected = duck(sf_dir, sql)
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    a, b = rows(got), rows(expected)
    if a != b:
        only_spark = list((a - b).items())[:5]
        only_duck = list((b - a).items())[:5]
        raise AssertionError(f"{sum(a.values())} vs {sum(b.values())} rows; "
                             f"only in Spark: {only_spark}; only in SQL: {only_duck}")
