"""Train/test splits of cleaned rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumage.schema import KEY

TRAIN, TEST = "train", "test"


def hash_remainder(key: Column | str = KEY, seed: int = 46, buckets: int = 10_000) -> Column:
    """The first eight hex digits of the MD5 of ``'<seed>:<key>'``, as an unsigned integer, modulo ``buckets``."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % buckets


def hash_split_column(key: Column | str = KEY, seed: int = 46, train_share: float = 0.7,
                      buckets: int = 10_000) -> Column:
    """``train`` where ``hash_remainder`` is below ``train_share * buckets``, else ``test``; independent of partitioning."""
    below = hash_remainder(key, seed, buckets) < round(train_share * buckets)
    return F.when(below, F.lit(TRAIN)).otherwise(F.lit(TEST))


def hold_out_fold(df: DataFrame, fold: int, folds: int = 3, column: str = "split") -> DataFrame:
    """``df`` with ``column`` set to ``test`` in one of ``folds`` folds by record key, and to ``train`` in the others."""
    return df.withColumn(column, F.when(hash_remainder() % folds == fold, F.lit(TEST)).otherwise(F.lit(TRAIN)))


def hash_split(df: DataFrame, key: str = KEY, seed: int = 46, train_share: float = 0.7,
               column: str = "split") -> DataFrame:
    """Add a repeatable ``split`` column; copies of a record share their split."""
    return df.withColumn(column, hash_split_column(key, seed, train_share))


def random_split(df: DataFrame, seed: int = 46, train_share: float = 0.7,
                 column: str = "split") -> DataFrame:
    """Add a seeded random ``split`` column, each row drawn on its own.

    One pass labels both parts, so they are disjoint and cover the input.  As
    with ``DataFrame.randomSplit``, the draw repeats on the same stored input
    with the same partitioning.
    """
    return df.withColumn(column, F.when(F.rand(seed) < train_share, F.lit(TRAIN))
                         .otherwise(F.lit(TEST)))


def train_rows(df: DataFrame, column: str = "split") -> DataFrame:
    return df.where(F.col(column) == TRAIN)


def test_rows(df: DataFrame, column: str = "split") -> DataFrame:
    return df.where(F.col(column) == TEST)
