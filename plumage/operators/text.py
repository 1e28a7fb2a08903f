"""Text features: tokens, stop-word removal, hashed term counts and IDF weights.

The stages are stock ``pyspark.ml`` transformers (JVM-side), so a text column
goes from string to a sparse 1,000-slot TF-IDF vector without Python.  The
long-form views (one row per token list or per non-zero bucket) read the
sparse vectors' own indices and values, never a dense copy.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.feature import (
    IDF,
    HashingTF,
    IDFModel,
    SQLTransformer,
    StopWordsRemover,
    Tokenizer,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumage.schema import KEY, TEXT_COLUMNS

NUM_FEATURES = 1000


@dataclass(frozen=True)
class TextColumns:
    """Names of the intermediate columns of one text source."""

    source: str

    @property
    def lower(self) -> str:
        return f"{self.source}_lower"

    @property
    def tokens(self) -> str:
        return f"{self.source}_tokens"

    @property
    def words(self) -> str:
        return f"{self.source}_words"

    @property
    def tf(self) -> str:
        return f"{self.source}_tf"

    @property
    def tfidf(self) -> str:
        return f"{self.source}_features"


def lower_case(source: str) -> SQLTransformer:
    """Lower-case by Unicode's rules; ``Tokenizer`` alone follows the machine's locale."""
    return SQLTransformer(statement=f"SELECT *, lower(`{source}`) AS `{TextColumns(source).lower}` FROM __THIS__")


def tokenizer(source: str) -> Tokenizer:
    """Split lower-cased text at each single white-space character."""
    names = TextColumns(source)
    return Tokenizer(inputCol=names.lower, outputCol=names.tokens)


def stop_words_remover(source: str) -> StopWordsRemover:
    """Drop the default English stop words, ignoring case."""
    names = TextColumns(source)
    return StopWordsRemover(inputCol=names.tokens, outputCol=names.words,
                            stopWords=StopWordsRemover.loadDefaultStopWords("english"),
                            caseSensitive=False, locale="en_US")


def hashing_tf(source: str, num_features: int = NUM_FEATURES) -> HashingTF:
    """Raw counts of words in ``num_features`` MurmurHash3 buckets."""
    names = TextColumns(source)
    return HashingTF(inputCol=names.words, outputCol=names.tf, numFeatures=num_features,
                     binary=False)


def idf(source: str) -> IDF:
    """``tf * ln((N + 1) / (df + 1))`` per bucket, no minimum document frequency."""
    names = TextColumns(source)
    return IDF(inputCol=names.tf, outputCol=names.tfidf, minDocFreq=0)


def term_frequency_stages(source: str, num_features: int = NUM_FEATURES) -> list:
    return [lower_case(source), tokenizer(source), stop_words_remover(source),
            hashing_tf(source, num_features)]


def term_counts(df: DataFrame, sources: Sequence[str] = TEXT_COLUMNS,
                num_features: int = NUM_FEATURES) -> DataFrame:
    """``df`` with the token, word and hashed-count columns of every source."""
    stages = [st for s in sources for st in term_frequency_stages(s, num_features)]
    return PipelineModel(stages=stages).transform(df)


def fit_text_features(df: DataFrame, sources: Sequence[str] = TEXT_COLUMNS,
                      num_features: int = NUM_FEATURES,
                      counts: DataFrame | None = None) -> PipelineModel:
    """Fit the four text stages of every source on ``df``.

    Term counts of all sources are computed in one pass and persisted, so
    each IDF fit reads the sparse counts instead of tokenising the text again.
    ``counts`` may hand in rows that already carry the hashed counts.
    """
    if counts is not None:
        idfs = [idf(s).fit(counts) for s in sources]
    else:
        counts = term_counts(df, sources, num_features).select(
            *[TextColumns(s).tf for s in sources]).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            idfs = [idf(s).fit(counts) for s in sources]
        finally:
            counts.unpersist()
    stages: list = []
    for s, fitted in zip(sources, idfs):
        stages += [*term_frequency_stages(s, num_features), fitted]
    return PipelineModel(stages=stages)


_ENTRIES = "array<struct<bucket:int,value:double>>"


def vector_entries(parsed: Column) -> Column:
    """``array<struct<bucket, value>>`` of the stored entries of a unwrapped vector.

    A sparse vector yields its stored indices and values; a dense one every
    slot.  ``parsed`` is the vector's own struct, from ``unwrap_udt``.
    """
    sparse = F.arrays_zip(parsed["indices"], parsed["values"]).cast(_ENTRIES)
    dense = F.arrays_zip(F.sequence(F.lit(0), F.size(parsed["values"]) - 1),
                         parsed["values"]).cast(_ENTRIES)
    return F.when(parsed["type"] == 0, sparse).otherwise(dense)


def long_form(df: DataFrame, columns: dict[str, str], key: str = KEY,
              name: str = "tokens") -> DataFrame:
    """``(key, source, name)`` with one row per row and source, from one scan."""
    parts = F.array(*[F.struct(F.lit(src).alias("source"), F.col(col).alias(name))
                      for src, col in columns.items()])
    return df.select(key, F.inline(parts))


def bucket_rows(df: DataFrame, vectors: dict[str, str], key: str = KEY,
                value: str = "tf") -> DataFrame:
    """``(key, source, bucket, value)`` for each stored entry of each source's vector."""
    entries = long_form(df, vectors, key, "v").select(key, "source",
                                                      F.unwrap_udt("v").alias("_parsed"))
    return entries.select(key, "source", F.inline(vector_entries(F.col("_parsed")))).select(
        key, "source", "bucket", F.col("value").alias(value))


def idf_table(model: PipelineModel, spark, sources: Sequence[str] = TEXT_COLUMNS) -> DataFrame:
    """``(source, bucket, doc_freq, weight)`` of the fitted IDF stages.

    The weights are model parameters, one per bucket, so the table has
    ``sources * num_features`` rows whatever the data size.
    """
    idfs = [s for s in model.stages if isinstance(s, IDFModel)]
    rows = []
    for src, stage in zip(sources, idfs):
        weights = stage.idf.toArray().tolist()
        freqs = list(stage.docFreq)
        rows += [(src, b, int(freqs[b]), float(weights[b])) for b in range(len(weights))]
    return spark.createDataFrame(rows, "source string, bucket int, doc_freq bigint, weight double")
