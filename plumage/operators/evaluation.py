"""Confusion counts and classification metrics, all from one aggregation.

Every metric derives from the long-form confusion table ``(group..., label,
prediction, count)``, which holds at most ``groups * classes^2`` rows however
many predictions there are.  The predictions are scanned once, with a
partial (map-side) and a final hash aggregate; everything after works on the
small confusion table.

For class c in a group of N rows: n rows have label c, p rows prediction c,
tp rows both.  precision = tp/p, recall = tp/n, F1 = 2PR/(P+R), each 0 when
its denominator is 0.  Weighted metrics sum n/N times the class metric.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GROUP = ("model", "split")


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def confusion_counts(predictions: DataFrame, by: Sequence[str] = GROUP,
                     label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``(by..., label, prediction, count)`` for every pair that occurs."""
    return predictions.groupBy(*by, label, prediction).agg(F.count(F.lit(1)).alias("count"))


def class_counts(confusion: DataFrame, by: Sequence[str] = GROUP, label: str = "label",
                 prediction: str = "prediction") -> DataFrame:
    """``(by..., label, support, predicted, true_positives)`` per class of each group.

    Each confusion cell adds its count to the support of its label and to the
    predicted count of its prediction; one grouped sum then gives all three.
    """
    cnt = F.col("count")
    parts = F.array(
        F.struct(F.col(label).alias("c"), cnt.alias("n"), F.lit(0).cast("bigint").alias("p"),
                 F.when(F.col(label) == F.col(prediction), cnt).otherwise(0).alias("tp")),
        F.struct(F.col(prediction).alias("c"), F.lit(0).cast("bigint").alias("n"),
                 cnt.alias("p"), F.lit(0).cast("bigint").alias("tp")),
    )
    return (confusion.select(*by, F.inline(parts))
            .groupBy(*by, F.col("c").alias(label))
            .agg(F.sum("n").alias("support"), F.sum("p").alias("predicted"),
                 F.sum("tp").alias("true_positives")))


def per_class_metrics(confusion: DataFrame, by: Sequence[str] = GROUP,
                      label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall and F1 of each class that occurs as label or prediction."""
    counts = class_counts(confusion, by, label, prediction)
    precision = _ratio(F.col("true_positives"), F.col("predicted"))
    recall = _ratio(F.col("true_positives"), F.col("support"))
    out = counts.withColumns({"precision": precision, "recall": recall})
    f1 = _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1).select(
        *by, label, F.col("support").cast("bigint").alias("support"),
        F.col("predicted").cast("bigint").alias("predicted"),
        F.col("true_positives").cast("bigint").alias("true_positives"),
        "precision", "recall", "f1")


def metrics_from_confusion(confusion: DataFrame, by: Sequence[str] = GROUP,
                           label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``(by..., rows, weighted_f1, weighted_precision, weighted_recall, accuracy)``."""
    per_class = per_class_metrics(confusion, by, label, prediction)
    n = F.col("support")
    out = per_class.groupBy(*by).agg(
        F.sum(n).alias("rows"),
        F.sum(n * F.col("f1")).alias("_f1"),
        F.sum(n * F.col("precision")).alias("_precision"),
        F.sum(n * F.col("recall")).alias("_recall"),
        F.sum("true_positives").alias("_tp"))
    rows = F.col("rows")
    return out.select(*by, rows.cast("bigint").alias("rows"),
                      _ratio(F.col("_f1"), rows).alias("weighted_f1"),
                      _ratio(F.col("_precision"), rows).alias("weighted_precision"),
                      _ratio(F.col("_recall"), rows).alias("weighted_recall"),
                      _ratio(F.col("_tp"), rows).alias("accuracy"))


def model_report(predictions: DataFrame, by: Sequence[str] = GROUP, label: str = "label",
                 prediction: str = "prediction") -> DataFrame:
    """Row count and the four metrics per group, from one pass over the predictions."""
    return metrics_from_confusion(confusion_counts(predictions, by, label, prediction),
                                  by, label, prediction)


def metric(predictions: DataFrame, name: str, by: Sequence[str] = GROUP) -> DataFrame:
    """One metric column (``weighted_f1``, ``weighted_precision``, ...) per group."""
    return model_report(predictions, by).select(*by, name)


def overfit_gap(report: DataFrame, model: str = "model", split: str = "split") -> DataFrame:
    """Training against test F1 and accuracy per model having both splits."""
    def pick(metric_name: str, part: str) -> Column:
        return F.max(F.when(F.col(split) == part, F.col(metric_name))).alias(f"{part}_{metric_name}")

    wide = report.groupBy(model).agg(pick("weighted_f1", "train"), pick("weighted_f1", "test"),
                                     pick("accuracy", "train"), pick("accuracy", "test"))
    wide = wide.where(F.col("train_weighted_f1").isNotNull() & F.col("test_weighted_f1").isNotNull())
    return wide.select(model, "train_weighted_f1", "test_weighted_f1",
                       (F.col("train_weighted_f1") - F.col("test_weighted_f1")).alias("f1_gap"),
                       "train_accuracy", "test_accuracy",
                       (F.col("train_accuracy") - F.col("test_accuracy")).alias("accuracy_gap"))


def majority_baseline(confusion: DataFrame, by: Sequence[str] = GROUP, label: str = "label",
                      prediction: str = "prediction") -> DataFrame:
    """Share of the most frequent label (smallest on ties) against the model's accuracy."""
    counts = class_counts(confusion, by, label, prediction).where(F.col("support") > 0)
    best = F.max(F.struct(F.col("support"), (-F.col(label)).alias("neg")))
    out = counts.groupBy(*by).agg(best.alias("_best"), F.sum("support").alias("_rows"),
                                  F.sum("true_positives").alias("_tp"))
    share = F.col("_best.support") / F.col("_rows")
    accuracy = F.col("_tp") / F.col("_rows")
    return out.select(*by, (-F.col("_best.neg")).alias("majority_label"),
                      share.alias("majority_share"), accuracy.alias("accuracy"),
                      (accuracy - share).alias("lift"))


def log_loss(scored: DataFrame, by: Sequence[str] = GROUP, label: str = "label",
             probability: str = "probability", least: float = 1e-15) -> DataFrame:
    """``(by..., rows, log_loss)``: the mean of -ln p over the probabilities of the true classes.

    A probability below ``least``, or a missing one, counts as ``least``.
    """
    p = F.coalesce(F.get(probability, F.col(label).cast("int")), F.lit(0.0))
    return scored.groupBy(*by).agg(F.count(F.lit(1)).alias("rows"),
                                   F.avg(-F.log(F.greatest(p, F.lit(least)))).alias("log_loss"))


def calibration(scored: DataFrame, classes: int, by: Sequence[str] = GROUP, label: str = "label",
                probability: str = "probability", bins: int = 10) -> DataFrame:
    """``(by..., label, bin, rows, mean_probability, observed_share)`` of each class.

    Every row counts once for each class, in the bin of its probability; a
    lower edge belongs to its bin, and probability 1 to the last one.
    """
    each = F.array(*[F.struct(F.lit(float(i)).alias("class"),
                              F.coalesce(F.get(probability, F.lit(i)), F.lit(0.0)).alias("p"))
                     for i in range(classes)])
    rows = scored.select(*by, F.col(label).alias("_true"), F.inline(each))
    place = F.least(F.floor(F.col("p") * bins), F.lit(bins - 1)).cast("int")
    return (rows.groupBy(*by, F.col("class").alias("label"), place.alias("bin"))
            .agg(F.count(F.lit(1)).alias("rows"), F.avg("p").alias("mean_probability"),
                 F.avg((F.col("_true") == F.col("class")).cast("int")).alias("observed_share")))
