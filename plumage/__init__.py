"""Spark-native classification of crowd-labelled account profiles.

The package reads messy profile exports (CSV files or Parquet tables), repairs
records broken across lines, cleans and types their columns, derives colour,
calendar, categorical and TF-IDF features, trains decision-tree and
random-forest classifiers and reports confusion counts and weighted metrics.
Every step is a DataFrame -> DataFrame (or Column -> Column) function built
from native Spark SQL expressions and stock ``pyspark.ml`` stages.
"""

__version__ = "0.1.0"
