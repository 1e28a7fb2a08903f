"""Tree classifiers and scoring.

Training uses MLlib's distributed histogram-based tree induction; the model
input should be persisted (or written) before fitting, since induction scans
it once per tree level.  ``training_rows`` deals it out to tasks of bounded size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import (
    DecisionTreeClassificationModel, DecisionTreeClassifier, RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.operators.dictionary import decode_column
from plumage.schema import KEY
from plumage.session import checkpoint_root, spread

# The fixed seed of the forest (the JVM's default for this estimator).
FOREST_SEED = 207336481
#: Rows of the model input that one training task holds, about 200 MB of 2,014 slots.
ROWS_PER_TASK = 25_000


def training_rows(train: DataFrame, most: int = ROWS_PER_TASK) -> DataFrame:
    """``label, features`` of the rows, in partitions of about ``most`` rows at most.

    Sparse vectors take little room in files, so one task may read hundreds of
    thousands of them, but tree induction keeps a number for every slot.  Rows
    that are dealt out anew are put in order of their key, so a seeded forest
    draws the same samples each time.
    """
    needed = -(-train.count() // most)
    if train.rdd.getNumPartitions() < needed:
        train = spread(train, needed).sortWithinPartitions(KEY)
    return train.select("label", "features")


def train_decision_tree(train: DataFrame, features: str = "features", label: str = "label",
                        max_depth: int = 5, max_bins: int = 160, seed: int = 0,
                        min_instances_per_node: int = 1,
                        impurity: str = "gini") -> DecisionTreeClassificationModel:
    """A classification tree: Gini, depth 5, 160 bins, seed 0 by default."""
    return DecisionTreeClassifier(featuresCol=features, labelCol=label, maxDepth=max_depth,
                                  maxBins=max_bins, seed=seed, impurity=impurity,
                                  minInstancesPerNode=min_instances_per_node).fit(train)


def train_random_forest(train: DataFrame, features: str = "features", label: str = "label",
                        num_trees: int = 20, max_depth: int = 20, max_bins: int = 160,
                        min_instances_per_node: int = 70, seed: int = FOREST_SEED,
                        subset: str = "sqrt", impurity: str = "gini",
                        checkpoint_interval: int = 10) -> RandomForestClassificationModel:
    """A bootstrap forest: 20 trees, depth 20, 160 bins, 70 rows per child, sqrt features.

    Deep trees keep each row's node id in a cached column instead of shipping
    the trees to every task at every level, and that cache is checkpointed
    to the shared checkpoint folder every ``checkpoint_interval`` levels, so
    a lost executor does not replay the whole induction.
    """
    checkpoint_root(train.sparkSession)
    return RandomForestClassifier(featuresCol=features, labelCol=label, numTrees=num_trees,
                                  maxDepth=max_depth, maxBins=max_bins,
                                  minInstancesPerNode=min_instances_per_node, seed=seed,
                                  featureSubsetStrategy=subset, impurity=impurity,
                                  bootstrap=True, cacheNodeIds=True,
                                  checkpointInterval=checkpoint_interval).fit(train)


def score(model, df: DataFrame, labels: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``keep..., probability (array), prediction, predicted_label`` for each row."""
    scored = model.transform(df)
    return scored.select(*keep, vector_to_array("probability").alias("probability"),
                         F.col("prediction"),
                         decode_column("prediction", labels).alias("predicted_label"))


def predict(model, df: DataFrame, labels: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """``keep..., prediction, predicted_label`` for each row."""
    return score(model, df, labels, keep).drop("probability")


def feature_importances(models: dict[str, object], slot_names: Sequence[str],
                        spark) -> DataFrame:
    """``(model, slot, feature, importance)`` for every slot a model uses.

    Importances are model parameters, at most one per slot, so the table is
    bounded by the feature width whatever the data size.
    """
    rows = []
    for name, model in models.items():
        vec = model.featureImportances
        for slot, value in zip(vec.indices.tolist(), vec.values.tolist()):
            if value > 0:
                rows.append((name, int(slot), slot_names[slot], float(value)))
    return spark.createDataFrame(rows, "model string, slot int, feature string, importance double")
