"""The corpus operators over a folder of tables, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.llm.common import word_count
from plumage.llm.fingerprints import compare_neighbours, count_close
from plumage.llm.language import learn_languages, predict_languages
from plumage.llm.licenses import scan_licenses
from plumage.llm.lines import drop_repeated_lines
from plumage.llm.mixing import mix_sources, taken_words
from plumage.llm.neardup import near_duplicates
from plumage.llm.packing import pack_documents
from plumage.llm.quality import score_quality
from plumage.llm.search import largest_products
from plumage.llm.sharding import shard_corpus


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(folds: int) -> Column:
    """A document's fold for held-out tests, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 1, 2, 3, 1, ..."""
    return taken_words(mix_sources(_table(spark, folder, "documents")))


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus in 16 shards of equal bytes, copies kept together."""
    return shard_corpus(_table(spark, folder, "documents"), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in every document."""
    return scan_licenses(_table(spark, folder, "documents"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's class of near duplicates: five-word runs, similarity 0.8 or more."""
    return near_duplicates(_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learnt from four of five folds of the documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = fold(5) == 0
    found = predict_languages(docs.select("doc_id", "text"), learn_languages(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without passages of three sentences or lines that occur before."""
    return drop_repeated_lines(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, learnt from the labels of two of three folds."""
    held_out = fold(3) == 1
    scored = score_quality(_table(spark, folder, "documents"),
                           _table(spark, folder, "labels").where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every 50th vector, components in 256ths."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vectors = (_table(spark, folder, "embeddings").where(finite)
               .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector")))
    return largest_products(vectors, vectors.where("vec_id % 50 = 0"), 5)


def neighbour_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, compared with each other and the next.

    For every 100th document, ``close`` is the number of other documents with almost the same fingerprint.
    """
    found = compare_neighbours(_table(spark, folder, "documents"))
    asked = F.coalesce(F.col("doc_id") % 100 == 0, F.lit(False))
    return (found.where(asked).join(count_close(found, asked), "fingerprint", "left").select(*found.columns, "close")
            .unionByName(found.where(~asked).withColumn("close", F.lit(None).cast("long"))))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 4,096 words, equal texts never in one sequence."""
    return pack_documents(_table(spark, folder, "documents"), word_count(F.col("text")), F.xxhash64("text"))
