"""Category dictionaries: fitting, bin-limit check, indexing and decoding.

A dictionary maps each distinct level of a column to an index by descending
row count, ties by level in code-point order; any other value, null
included, maps to the extra index ``k`` (the number of levels).  A fitted
dictionary is a table of any size and ``index_column`` joins with it.  Models
need their levels on the driver: those of labels, and of categories that have
passed the check against the tree's bins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fit_dictionary(df: DataFrame, column: str) -> DataFrame:
    """``(level, index, rows)`` for each non-null value of ``column``."""
    counts = (df.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("level"))
              .agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("_start", F.substring("level", 1, 2)))
    # Levels are ranked among those with the same count and start; a small table of these
    # groups tells how many levels come before, so no task sorts all levels.
    group = ["rows", "_start"]
    before = Window.orderBy(F.desc("rows"), "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.groupBy(*group).agg(F.count(F.lit(1)).alias("_n")).select(
        *group, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy(*group).orderBy("level"))
    return (counts.withColumn("_inside", inside).join(offsets, group)
            .select("level", (F.col("_before") + F.col("_inside") - 1).cast("int").alias("index"), "rows"))


def dictionary_levels(dictionary: DataFrame) -> list[str]:
    """The levels of a fitted dictionary in index order, brought to the driver for a model."""
    return [r.level for r in dictionary.orderBy("index").select("level").collect()]


def indexer(levels: Sequence[str], column: str, output: str) -> StringIndexerModel:
    """A ``StringIndexerModel`` for fixed levels; unseen values and nulls get ``k``."""
    return StringIndexerModel.from_labels(list(levels), inputCol=column, outputCol=output,
                                          handleInvalid="keep")


def index_column(df: DataFrame, column: str, dictionary: DataFrame, output: str) -> DataFrame:
    """Add ``output``, the double index of ``column`` in a fitted dictionary."""
    levels = dictionary.select(F.col("level").alias("_level"), F.col("index").alias("_index"))
    unseen = dictionary.count()
    return (df.join(levels, F.col(column) == F.col("_level"), "left")
            .withColumn(output, F.coalesce("_index", F.lit(unseen)).cast("double"))
            .drop("_level", "_index"))


def category_bins_check(train: DataFrame, features: Sequence[str], max_bins: int = 160) -> DataFrame:
    """One row per categorical feature: ``feature, levels, categories, bins, ok``.

    ``levels`` counts distinct values exactly; ``categories`` adds the unknown
    level; ``bins`` is the smaller of ``max_bins`` and the training rows, the
    limit a tree applies.  All counts come from one aggregation.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.countDistinct(F.col(c)).alias(f"_levels_{i}") for i, c in enumerate(features)]
    totals = train.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("feature"), F.col(f"_levels_{i}").alias("levels"))
            for i, c in enumerate(features)]
    out = totals.select("_rows", F.inline(F.array(*rows)))
    bins = F.least(F.lit(max_bins).cast("bigint"), F.col("_rows"))
    return out.select("feature", F.col("levels").cast("bigint").alias("levels"),
                      (F.col("levels") + 1).cast("bigint").alias("categories"),
                      bins.alias("bins"), ((F.col("levels") + 1) <= bins).alias("ok"))


def bins_check_from_dictionary(dictionary: DataFrame, feature: str,
                               max_bins: int = 160) -> DataFrame:
    """``category_bins_check`` read off a fitted dictionary of a never-null column.

    The dictionary already holds one row per level with its row count, so the
    check needs no further pass over the training rows.
    """
    totals = dictionary.agg(F.count(F.lit(1)).alias("levels"), F.sum("rows").alias("_rows"))
    bins = F.least(F.lit(max_bins).cast("bigint"), F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint"))
    return totals.select(F.lit(feature).alias("feature"), F.col("levels").cast("bigint").alias("levels"),
                         (F.col("levels") + 1).cast("bigint").alias("categories"),
                         bins.alias("bins"), ((F.col("levels") + 1) <= bins).alias("ok"))


def ensure_category_bins(check: DataFrame) -> None:
    """Raise a clear error when a categorical feature has more levels than bins."""
    bad = check.where(~F.col("ok")).collect()
    if bad:
        detail = ", ".join(f"{r.feature}: {r.categories} categories > {r.bins} bins" for r in bad)
        raise ValueError(f"categorical features exceed the tree's bin limit ({detail}); "
                         f"raise max_bins or merge rare levels")


def decode_column(index: Column | str, labels: Sequence[str]) -> Column:
    """The label at position ``index``; an index outside ``labels`` raises an error."""
    index = F.col(index) if isinstance(index, str) else index
    valid = (index.isNotNull() & (index >= 0) & (index < len(labels))
             & (index == F.floor(index)))
    table = F.array(*[F.lit(v) for v in labels])
    return F.when(valid, F.element_at(table, index.cast("int") + 1)).otherwise(
        F.raise_error(F.concat(F.lit("class index outside the label dictionary: "),
                               F.coalesce(index.cast("string"), F.lit("null")))))


def decode_label(df: DataFrame, labels: Sequence[str], column: str = "prediction",
                 output: str = "predicted_label") -> DataFrame:
    return df.withColumn(output, decode_column(column, labels))

