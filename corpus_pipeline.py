"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns a DataFrame.  All but the
last return documents with the columns they came with.  ``run`` writes what a
stage returns to the shared checkpoint folder and hands the table to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.llm.common import stored, word_count
from plumage.llm.language import UNKNOWN, learn_languages, predict_languages
from plumage.llm.lines import drop_repeated_lines
from plumage.llm.mixing import mix_order, mix_sources, taken_words
from plumage.llm.neardup import near_duplicates
from plumage.llm.packing import pack_documents
from plumage.session import run_folder, temporary_tables, write_table

#: A table of so many sources takes a few megabytes, and is broadcast.
MOST_SOURCES = 20_000


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a letter and texts that no learnt language explains.

    The latter cost over 32 bits more in the best language than as plain bytes.
    Where no text has a lang to learn from, all texts with a letter stay.
    """
    names = docs.columns
    trees = learn_languages(docs.select("doc_id", "text", "lang"))
    if trees is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    others = F.struct(*[c for c in names if c != "text"]).alias("others")
    plain = docs.select("doc_id", "text", others)
    found = predict_languages(plain, trees)
    excess = (F.coalesce("bits", F.lit(0.0)) - 8) * F.octet_length("text")
    return found.where((F.col("lang_pred") != UNKNOWN) & (excess <= 32)).select(
        *["text" if c == "text" else f"others.`{c}`" for c in names])


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of three sentences or lines that occur before, and count the characters anew."""
    return (drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))
            .select(*docs.columns))


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document, by doc_id, of each class of near duplicates.

    Of rows that repeat both doc_id and text one stays; rows without doc_id stay.
    """
    found = stored(near_duplicates(docs).groupBy("doc_id", "class_id").agg(F.count("*").alias("rows"))
                   .where("doc_id <> class_id or rows > 1"), "corpus-classes")
    extra = found.where("doc_id <> class_id").select("doc_id").distinct()
    repeated = found.where("doc_id = class_id").select("doc_id")
    firsts = (docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
              .unionByName(docs.join(repeated, "doc_id", "left_anti")))
    return firsts.join(extra, "doc_id", "left_anti").select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out whole documents as the mix of sources takes their words.

    Documents without doc_id or source take part like all others.  A source is
    taken in one fixed order, so all its documents up to a certain one are
    repeated once more than the rest.  That one is looked up by source, and the
    texts stay where they are.
    """
    sized = docs.withColumn("_size", word_count(F.col("text")))
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    cuts = (taken_words(mix_sources(docs)).where("size > 0")
            .withColumns({"_times": times, "_order": mix_order(F.col("doc_id"), F.col("size"))})
            .groupBy(F.col("source").alias("_source"), "_times").agg(F.max("_order").alias("_last"))
            .groupBy("_source").agg(F.array_sort(F.collect_list(F.struct("_last", "_times"))).alias("_cuts")))
    cuts = stored(cuts, "corpus-cuts")
    if cuts.count() <= MOST_SOURCES:
        cuts = F.broadcast(cuts)
    own = F.filter("_cuts", lambda cut: cut["_last"] >= mix_order(F.col("doc_id"), F.col("_size")))[0]["_times"]
    return (sized.where("_size > 0").join(cuts, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_times", own).where("_times > 0")
            .withColumn("_turn", F.explode(F.sequence(F.lit(1), "_times"))).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 4,096 words."""
    return pack_documents(docs, word_count(F.col("text")), F.xxhash64("text"))


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", cut_repeated_lines),
    ("near duplicates", keep_one_of_each_class),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        target = run_folder(spark, f"corpus-{name.replace(' ', '-')}")
        with temporary_tables(spark):
            docs = write_table(stage(spark, docs, folder), target)
    return STAGES[-1][1](spark, docs, folder)
