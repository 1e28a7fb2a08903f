"""Column rules and helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumage.session import run_folder, write_table

#: A word is a run of anything but blanks, tabs and line ends.
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared checkpoint folder and read back.

    Later steps start from the table, so a lost executor costs no more than its
    own tasks, and the optimiser knows the table's size.
    """
    return write_table(df, run_folder(df.sparkSession, name))


def hash_bucket(column: Column) -> Column:
    """One of 4,096 even buckets, by the upper bits of a 64-bit hash."""
    return F.shiftrightunsigned(column, 52).cast("int")


def running_total(df: DataFrame, group: str, bucket: str, order: list[str], amount: Column,
                  name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the earlier rows of the same group.

    Rows stand in the order (bucket, order).  Totals are taken inside each
    (group, bucket) and shifted by those of earlier buckets, so a group that
    holds most rows is still spread over all tasks.  ``df`` is read twice and
    should be a stored table; ``group`` and ``bucket`` must not be null.
    """
    inside = Window.partitionBy(group, bucket).orderBy(*order)
    before = Window.partitionBy(group).orderBy(bucket)
    earlier = (Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    bases = (df.groupBy(group, bucket).agg(F.sum(amount).alias("_amount"))
             .select(group, bucket,
                     F.coalesce(F.sum("_amount").over(before.rowsBetween(*earlier)), zero).alias("_base")))
    return (df.withColumn("_inside", F.coalesce(F.sum(amount).over(inside.rowsBetween(*earlier)), zero))
            .join(bases, [group, bucket])
            .withColumn(name, F.col("_inside") + F.col("_base")).drop("_inside", "_base"))


def join_counted(rows: DataFrame, counted: DataFrame, keys: list[str], times: str, hot: int = 2000) -> DataFrame:
    """``rows`` joined with ``counted``, which has one row per key and in ``times`` the key's number of rows.

    Keys that hold more than one in ``hot`` of all rows would each land in one
    task.  There are fewer than ``hot`` of them, so they are broadcast; the
    others meet their rows in a shuffle.  Both tables are read twice and should
    be stored ones.  Null keys match nothing.
    """
    limit = rows.count() / hot
    frequent = F.broadcast(counted.where(F.col(times) > limit))
    return rows.join(frequent, keys).unionByName(
        rows.join(frequent.select(*keys), keys, "left_anti").join(counted.where(F.col(times) <= limit), keys))


def marks(hashes: DataFrame) -> DataFrame:
    """(word, bits): one bit set for each of the 64-bit hashes in the only column of ``hashes``.

    Each hash has one of 2^24 bits, 64 to a row, so the table has at most
    262,144 rows and can always be broadcast.
    """
    own = F.col(f"`{hashes.columns[0]}`")
    return (hashes.select(_mark_word(own).alias("word"), _mark_bit(own).alias("bit"))
            .groupBy("word").agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), "bit")).alias("bits")))


def join_marks(rows: DataFrame, own: Column, marked: DataFrame, how: str) -> DataFrame:
    """``rows`` whose hash has its bit set in ``marks`` (``left_semi``), or the others (``left_anti``).

    The others certainly lack a partner.  Parting them from the rest before a
    join with a large table leaves wide rows, such as texts, where they are.
    """
    there = (F.col("_word") == _mark_word(own)) & (F.getbit("_bits", _mark_bit(own)) == 1)
    return rows.join(F.broadcast(marked.toDF("_word", "_bits")), there, how)


def _mark_word(own: Column) -> Column:
    return F.shiftrightunsigned(own, 46).cast("int")


def _mark_bit(own: Column) -> Column:
    return own.bitwiseAND(63).cast("int")
