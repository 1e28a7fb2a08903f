"""The fitted feature pipeline and the 2,014-slot model input.

``fit_features`` fits, on the rows it is given:

* the label dictionary (always on all cleaned rows),
* the time-zone dictionary and both IDF weightings (on the training rows by
  default, on all rows with ``fit_on_all=True``),

and returns one ``PipelineModel`` of stock stages that turns a cleaned row
into ``label`` and a sparse ``features`` vector in the slot order below.
The same model applies unchanged to batch and streaming DataFrames.

Slots: 0-2 link_color, sidebar_color, tweet_count; 3-1002 text TF-IDF;
1003-2002 description TF-IDF; 2003 time-zone index (the only categorical
slot); 2004-2008 post day of week, month, hour, epoch, day of year;
2009-2013 account month, hour, epoch, day of year, day of week.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from plumage.operators import dictionary as dic
from plumage.operators import text
from plumage.schema import CATEGORY_COLUMN, LABEL, TEXT_COLUMNS

LEADING = ("link_color", "sidebar_color", "tweet_count")
TRAILING = (
    "tweet_created_day_of_week", "tweet_created_month_of_year", "tweet_created_hour_of_day",
    "tweet_created_epoch", "tweet_created_day_of_year",
    "account_created_month_of_year", "account_created_hour_of_day", "account_created_epoch",
    "account_created_day_of_year", "account_created_day_of_week",
)


@dataclass(frozen=True)
class FeatureSpec:
    """Which columns become the label and which slots, in which order.

    A category with more levels than trees have bins is an error.  With
    ``every_level`` the trees get as many bins as there are levels instead.
    """

    label: str = LABEL
    category: str = CATEGORY_COLUMN
    texts: Sequence[str] = TEXT_COLUMNS
    leading: Sequence[str] = LEADING
    trailing: Sequence[str] = TRAILING
    num_features: int = text.NUM_FEATURES
    max_bins: int = 160
    every_level: bool = False

    @property
    def category_index(self) -> str:
        return f"ind_{self.category}"

    def inputs(self) -> list[str]:
        return [*self.leading, *(text.TextColumns(s).tfidf for s in self.texts),
                self.category_index, *self.trailing]

    def slot_names(self) -> list[str]:
        """Name of every slot of the assembled vector, in slot order."""
        names = list(self.leading)
        for s in self.texts:
            names += [f"{s}_tfidf_{b}" for b in range(self.num_features)]
        return names + [self.category_index, *self.trailing]

    @property
    def width(self) -> int:
        return len(self.leading) + self.num_features * len(self.texts) + 1 + len(self.trailing)


TEXT_AND_CATEGORY = FeatureSpec(texts=("text",), leading=(), trailing=())


@dataclass
class FittedFeatures:
    """Fitted dictionaries and stages, with the tables they were built from."""

    spec: FeatureSpec
    labels: list[str]
    levels: list[str]
    label_dictionary: DataFrame
    category_dictionary: DataFrame
    text_model: PipelineModel
    model: PipelineModel = field(repr=False)
    max_bins: int = 160

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(df)

    def transform_counts(self, counts: DataFrame) -> DataFrame:
        """Like ``transform`` for rows that already carry the hashed term counts."""
        from pyspark.ml.feature import IDFModel, StringIndexerModel, VectorAssembler
        keep = [s for s in self.model.stages
                if isinstance(s, (StringIndexerModel, IDFModel, VectorAssembler))]
        return PipelineModel(stages=keep).transform(counts)

    def idf_weights(self) -> DataFrame:
        spark = self.label_dictionary.sparkSession
        return text.idf_table(self.text_model, spark, self.spec.texts)


def fit_features(clean: DataFrame, fit_rows: DataFrame, spec: FeatureSpec = FeatureSpec(),
                 check_bins: bool = True, fit_counts: DataFrame | None = None) -> FittedFeatures:
    """Fit dictionaries on ``clean`` (labels) and ``fit_rows`` (category, IDF).

    ``fit_counts``, when given, are ``fit_rows`` already carrying their hashed
    term counts (``text.term_counts``); the IDF weights are fitted on them.
    """
    label_dictionary = dic.fit_dictionary(clean, spec.label)
    labels = dic.dictionary_levels(label_dictionary)
    category_dictionary = dic.fit_dictionary(fit_rows, spec.category)
    # One bin more than levels, for unknown values.
    bins = max(spec.max_bins, category_dictionary.count() + 1) if spec.every_level else spec.max_bins
    if check_bins:
        # The category is filled before fitting, so every training row has a level.
        dic.ensure_category_bins(dic.bins_check_from_dictionary(
            category_dictionary, spec.category, bins))
    levels = dic.dictionary_levels(category_dictionary)
    text_model = text.fit_text_features(fit_rows, spec.texts, spec.num_features, fit_counts)
    stages = [dic.indexer(labels, spec.label, "label"),
              dic.indexer(levels, spec.category, spec.category_index),
              *text_model.stages,
              VectorAssembler(inputCols=spec.inputs(), outputCol="features")]
    return FittedFeatures(spec, labels, levels, label_dictionary, category_dictionary,
                          text_model, PipelineModel(stages=stages), bins)


def as_array(vector_column: str, alias: str | None = None):
    """A vector column as ``array<double>``."""
    return vector_to_array(vector_column).alias(alias or vector_column)
