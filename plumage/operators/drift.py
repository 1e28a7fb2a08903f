"""How far the inputs of a model have moved away from the rows it was trained on."""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plumage.operators import text as tx
from plumage.schema import CALENDAR_COLUMNS, CATEGORY_COLUMN, COLOR_COLUMNS, TEXT_COLUMNS

#: Inputs whose values have an order.
ORDERED = (*COLOR_COLUMNS, "tweet_count", *CALENDAR_COLUMNS)


def _sketch(rows: DataFrame, steps: int) -> tuple[int, dict[str, set[float]]]:
    """The number of rows, and per ordered input the values that cut them into ``steps`` equal parts."""
    shares = [i / steps for i in range(steps + 1)]
    cuts = [F.percentile_approx(F.col(c).cast("double"), shares, 20 * steps).alias(c) for c in ORDERED]
    found = rows.agg(F.count(F.lit(1)).alias("rows"), *cuts).first()
    return found["rows"], {c: {v for v in found[c] or () if math.isfinite(v)} for c in ORDERED}


def feature_drift(training: DataFrame, arrivals: DataFrame, steps: int = 500) -> DataFrame:
    """``feature, training_rows, arrival_rows, drift`` for each input column of cleaned profiles.

    ``drift`` goes from 0 (same distribution) to 1.  Where values have an order it
    is the largest difference between the two cumulative shares of rows;
    elsewhere half the summed differences between the shares of each level, or
    of each hashed word bucket in all words.  It is null if a set has no rows
    or no words.

    Cumulative shares are compared at cut points from a quantile sketch of
    each set, so a table of ``2 * steps`` places per input stands for all
    values, at an error of about ``1 / steps``.
    """
    (known, old), (came, new) = _sketch(training, steps), _sketch(arrivals, steps)
    places = Bucketizer(splitsArray=[[-math.inf, *(sorted(old[c] | new[c]) or [0.0]), math.inf] for c in ORDERED],
                        inputCols=list(ORDERED), outputCols=[f"{c}_place" for c in ORDERED])
    columns = (*ORDERED, CATEGORY_COLUMN, *TEXT_COLUMNS)
    both = (training.select(*columns, F.lit(True).alias("known"))
            .unionByName(arrivals.select(*columns, F.lit(False).alias("known"))))

    cell = lambda name, place, level: F.struct(F.lit(name).alias("feature"), place.cast("int").alias("place"), level.alias("level"))
    cells = [cell(c, F.col(f"{c}_place"), F.lit(None).cast("string")) for c in ORDERED]
    cells.append(cell(CATEGORY_COLUMN, F.lit(None), F.col(CATEGORY_COLUMN)))
    values = places.transform(both).select("known", F.inline(F.array(*cells)), F.lit(1.0).alias("n"))
    words = tx.bucket_rows(tx.term_counts(both), {s: tx.TextColumns(s).tf for s in TEXT_COLUMNS}, "known", "n").select(
        "known", F.col("source").alias("feature"), F.col("bucket").alias("place"), F.lit(None).cast("string").alias("level"), "n")
    side = lambda wanted: F.sum(F.when(F.col("known") == wanted, F.col("n")).otherwise(0.0))
    counts = values.unionByName(words).groupBy("feature", "place", "level").agg(side(True).alias("old"), side(False).alias("new"))

    whole = Window.partitionBy("feature")
    share = lambda c, window: F.sum(c).over(window) / F.nullif(F.sum(c).over(whole), F.lit(0.0))
    here = Window.partitionBy("feature", "place", "level")
    apart = lambda window: F.abs(share("old", window) - share("new", window))
    drift = (counts.select("feature", apart(whole.orderBy("place", "level")).alias("below"), apart(here).alias("here"))
             .groupBy("feature").agg(F.when(F.col("feature").isin(*ORDERED), F.max("below")).otherwise(F.sum("here") / 2).alias("drift")))
    names = training.sparkSession.createDataFrame([(c, known, came) for c in columns], "feature string, training_rows bigint, arrival_rows bigint")
    return names.join(drift, "feature", "left")
