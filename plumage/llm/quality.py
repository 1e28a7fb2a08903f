"""A text quality classifier of weighted rules over text statistics.

Small trees propose rules, each a conjunction of limits on a few statistics; a
lasso logistic regression picks and weighs them.  The result is one Spark
column expression, so scoring runs without Python and without a model file.
"""

from __future__ import annotations

from math import inf

from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumage.llm.common import WORD, stored

STATISTICS = ["words", "word_length", "symbols", "digits", "capitals", "distinct_words", "distinct_lines"]


def add_statistics(docs: DataFrame) -> DataFrame:
    """Add the STATISTICS of the text to every row; 0 for null and empty texts.

    words: number of words; word_length: code points per word; symbols,
    digits and capitals: their shares of all code points; distinct_words and
    distinct_lines: distinct ones, as a share of all.
    """
    text = F.coalesce("text", F.lit(""))
    left = lambda c, pattern: F.length(F.regexp_replace(c, pattern, ""))
    share = lambda part, whole: F.when(whole > 0, part / whole).otherwise(F.lit(0.0))
    return (docs.withColumn("_chars", F.length(text))
            .withColumn("_words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))
            .withColumn("_lines", F.split(text, "\n"))
            .withColumn("_rest", F.regexp_replace(text, r"[\p{Ll}\p{Lo}\s]+", ""))
            .withColumn("_plain", F.regexp_replace("_rest", r"\p{Lu}+", ""))
            .withColumn("_symbols", left(F.col("_plain"), r"[\p{L}\p{N}]+"))
            .withColumn("words", F.size("_words").cast("double"))
            .withColumn("word_length", share(F.col("_chars"), F.size("_words")))
            .withColumn("symbols", share(F.col("_symbols"), F.col("_chars")))
            .withColumn("digits", share(F.length("_plain") - F.col("_symbols"), F.col("_chars")))
            .withColumn("capitals", share(F.length("_rest") - F.length("_plain"), F.col("_chars")))
            .withColumn("distinct_words", share(F.size(F.array_distinct("_words")), F.size("_words")))
            .withColumn("distinct_lines", share(F.size(F.array_distinct("_lines")), F.size("_lines")))
            .drop("_chars", "_words", "_lines", "_rest", "_plain", "_symbols"))


#: A rule holds where low < statistic <= high for each (statistic, low, high).
Rule = tuple[tuple[str, float, float], ...]


def tree_rules(node, limits: dict[str, tuple[float, float]] | None = None) -> set[Rule]:
    """The path to every node below ``node``, a node of a fitted tree, as a rule."""
    if node.subtreeDepth() == 0:
        return set()
    name, cut, found = STATISTICS[node.split().featureIndex()], node.split().threshold(), set()
    low, high = (limits or {}).get(name, (-inf, inf))
    for child, bounds in ((node.leftChild(), (low, min(high, cut))), (node.rightChild(), (max(low, cut), high))):
        path = {**(limits or {}), name: bounds}
        found |= {tuple((n, *path[n]) for n in sorted(path))} | tree_rules(child, path)
    return found


def holds(rule: Rule) -> Column:
    """1 where the rule holds, else 0."""
    parts = [c for name, low, high in rule for c in (
        [F.col(name) > low] if low > -inf else []) + ([F.col(name) <= high] if high < inf else [])]
    condition = parts[0]
    for part in parts[1:]:
        condition = condition & part
    return F.when(condition, 1.0).otherwise(0.0)


def learn_rules(labelled: DataFrame, sample_rows: int = 20_000, trees: int = 12, depth: int = 3,
                penalty: float = 0.001, seed: int = 0) -> tuple[float, dict[Rule, float]]:
    """The intercept and the weighted rules, from rows (doc_id, quality 0 or 1, STATISTICS).

    At most about ``sample_rows`` rows are used, chosen by the hash of doc_id;
    rows without a label are passed over.  If all labels are equal, or there
    are none, there are no rules and the intercept gives the labels' share.
    """
    known = labelled.where("quality in (0, 1)")
    rows, good = known.agg(F.count("*"), F.sum("quality")).first()
    if not rows or good in (0, rows):
        return (0.0 if not rows else 10.0 if good else -10.0), {}
    chance = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) * F.lit(2.0 ** -53)
    label = F.col("quality").cast("double").alias("label")
    sample = stored(known.where(chance < sample_rows / rows).select(label, *STATISTICS).coalesce(4), "quality-sample")
    model = GBTClassifier(maxIter=trees, maxDepth=depth, subsamplingRate=0.7, seed=seed).fit(
        VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(sample))
    rules = sorted(set().union(*(tree_rules(tree._java_obj.rootNode()) for tree in model.trees)))
    if not rules:
        return 0.0, {}
    names = [f"r{i}" for i in range(len(rules))]
    truth = sample.select("label", *[holds(rule).alias(n) for rule, n in zip(rules, names, strict=True)])
    truth = VectorAssembler(inputCols=names, outputCol="features").transform(truth).select("label", "features")
    lasso = LogisticRegression(regParam=penalty, elasticNetParam=1.0, maxIter=60).fit(truth.cache())
    truth.unpersist()
    return lasso.intercept, {r: float(w) for r, w in zip(rules, lasso.coefficients, strict=True) if w}


def rule_score(intercept: float, rules: dict[Rule, float]) -> Column:
    """The probability of good quality as a column over the STATISTICS."""
    total = F.lit(intercept)
    for rule, weight in rules.items():
        total = total + holds(rule) * weight
    return 1 / (1 + F.exp(-total))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score, predicted) for every row of (doc_id, text).

    ``labels`` (doc_id, quality) are the rows to learn from.  score is the
    probability of label 1, predicted is 1 from 0.5 on.  Statistics are taken
    of every whole text, once, and written to a narrow table from which the
    rules are learnt and applied.  Null and empty texts are scored by their
    statistics, all 0.  Repeated rows are scored alike.  An empty table gives
    no rows.
    """
    table = stored(add_statistics(docs.select("doc_id", "text")).drop("text"), "quality-statistics")
    score = rule_score(*learn_rules(table.join(labels.select("doc_id", "quality"), "doc_id")))
    return (table.select("doc_id", score.alias("score"))
            .withColumn("predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0)))
