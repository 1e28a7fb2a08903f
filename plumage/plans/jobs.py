"""Whole jobs: from cleaned profile rows to fitted models, predictions and reports.

Each job materialises its cleaned, split rows and its model input as Parquet
tables under a work folder on shared storage.  That cuts the lineage (a lost
executor recomputes from the table, not from the raw export), lets later
scans prune columns, and keeps the many passes of dictionary fitting, IDF
fitting and tree induction off the raw data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumage.operators import evaluation as ev
from plumage.operators import models as md
from plumage.operators.features import FeatureSpec, FittedFeatures, fit_features
from plumage.operators.split import hash_split, train_rows
from plumage.operators.text import TextColumns, term_counts
from plumage.schema import KEY
from plumage.session import spread, write_table

MODEL_NAMES = ("decision_tree", "random_forest")


@dataclass
class ModelInput:
    """Split rows, the fitted feature stages and the assembled model input."""

    split_rows: DataFrame
    fitted: FittedFeatures
    rows: DataFrame  # unit_id, split, label, features (+ keep columns)

    @property
    def train(self) -> DataFrame:
        return train_rows(self.rows)


def split_rows(clean: DataFrame, work_dir: str, seed: int = 46,
               train_share: float = 0.7) -> DataFrame:
    """Cleaned rows with their hash split, written once under ``work_dir``."""
    return write_table(spread(hash_split(clean, seed=seed, train_share=train_share)),
                       f"{work_dir}/split_rows")


def prepare_model_input(clean: DataFrame, work_dir: str, spec: FeatureSpec = FeatureSpec(),
                        fit_on_all: bool = False, keep: Sequence[str] = ()) -> ModelInput:
    """Split, fit the feature stages and write ``(unit_id, split, label, features)``.

    The label dictionary is fitted on all rows; the category dictionary and
    the IDF weights on the training rows, or on all rows when ``fit_on_all``.
    """
    return featurise(split_rows(clean, work_dir), work_dir, spec, fit_on_all, keep)


def featurise(rows: DataFrame, work_dir: str, spec: FeatureSpec = FeatureSpec(),
              fit_on_all: bool = False, keep: Sequence[str] = ()) -> ModelInput:
    """``prepare_model_input`` for rows that have their ``split`` already."""
    # Tokenise every row once; the IDF fits and the model input share the counts.
    needed = [KEY, "split", spec.label, spec.category, *spec.leading, *spec.trailing, *keep]
    counts = (term_counts(rows, spec.texts, spec.num_features)
              .select(*dict.fromkeys(needed), *[TextColumns(s).tf for s in spec.texts])
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        fit_counts = counts if fit_on_all else train_rows(counts)
        fitted = fit_features(rows, rows if fit_on_all else train_rows(rows), spec,
                              fit_counts=fit_counts)
        model_input = fitted.transform_counts(counts).select(KEY, "split", "label", "features", *keep)
        written = write_table(model_input, f"{work_dir}/model_input")
    finally:
        counts.unpersist()
    return ModelInput(rows, fitted, written)


def fit_models(model_input: ModelInput, names: Sequence[str] = MODEL_NAMES,
               forest_seed: int = md.FOREST_SEED,
               forest_min_instances: int = 70) -> dict[str, object]:
    """Train the named classifiers on the training rows (persisted while fitting)."""
    train = md.training_rows(model_input.train).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = {}
        for name in names:
            if name == "decision_tree":
                fitted[name] = md.train_decision_tree(train, max_bins=model_input.fitted.max_bins)
            elif name == "random_forest":
                fitted[name] = md.train_random_forest(train, seed=forest_seed,
                                                      max_bins=model_input.fitted.max_bins,
                                                      min_instances_per_node=forest_min_instances)
            else:
                raise ValueError(f"unknown model {name!r}")
        return fitted
    finally:
        train.unpersist()


def predictions(models: dict[str, object], model_input: ModelInput,
                keep: Sequence[str] = (KEY, "split", "label")) -> DataFrame:
    """``model, keep..., prediction, predicted_label`` of every model on every row."""
    parts = [md.predict(m, model_input.rows, model_input.fitted.labels, keep)
             .select(F.lit(name).alias("model"), "*") for name, m in models.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def train_and_compare(clean: DataFrame, work_dir: str, spec: FeatureSpec = FeatureSpec(),
                      fit_on_all: bool = False, forest_seed: int = md.FOREST_SEED,
                      forest_min_instances: int = 70) -> DataFrame:
    """Both models on both splits: confusion counts and the metrics report, written under ``work_dir``."""
    model_input = prepare_model_input(clean, work_dir, spec, fit_on_all)
    models = fit_models(model_input, forest_seed=forest_seed,
                        forest_min_instances=forest_min_instances)
    confusion = write_table(ev.confusion_counts(predictions(models, model_input)), f"{work_dir}/confusion")
    return write_table(ev.metrics_from_confusion(confusion), f"{work_dir}/report")


def fit_tree(clean: DataFrame, work_dir: str, spec: FeatureSpec = FeatureSpec(),
             fit_on_all: bool = False) -> tuple[ModelInput, object]:
    """Model input and a decision tree fitted on its training rows."""
    model_input = prepare_model_input(clean, work_dir, spec, fit_on_all)
    return model_input, fit_models(model_input, ("decision_tree",))["decision_tree"]
