"""Mix the sources of a corpus to target weights with a low-discrepancy schedule.

Every source is a shuffled stream of its documents, cut into blocks of equally
many words.  A schedule of slots decides which source comes next: slot n maps
the point frac(n * golden ratio) through the sources' cumulative weights, so
any stretch of the schedule holds each source close to its weight.  The k-th
slot of a source takes the k-th block of its stream; a stream that is used up
starts again, up to ``limit`` times.
"""

from __future__ import annotations

from math import sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumage.llm.common import hash_bucket, running_total, stored, word_count

GOLDEN = (sqrt(5) - 1) / 2
#: Slot numbers are split into two digits of this base, which keeps their points exact.
DIGIT = 1 << 20
#: The unit interval is cut into this many cells, to find a point's source by an equality join.
CELLS = 4096
#: Slots are ranked per source within stretches of this length.
STRETCH = 1 << 14


def source_key(source: Column) -> Column:
    """A key that sorts sources by code point with null last, and joins null with null."""
    return F.struct(source.isNull().alias("missing"), F.coalesce(source, F.lit("")).alias("name"))


def add_targets(sources: DataFrame, weights: tuple[int, ...], limit: int) -> DataFrame:
    """Add to (kind, source_size), one row per source, the target in words.

    Weights repeat over the sources in code-point order and share out all
    words.  No target exceeds ``limit`` times its source; what that cuts off
    goes to the other sources by weight.  Sorted by the level at which they
    fill up, the sources share the highest level that any prefix of full ones
    leaves to the rest, so one pass finds it.
    """
    place = F.row_number().over(Window.orderBy("kind")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1)
    filling = Window.orderBy(F.col("most") / F.col("weight"), "kind")
    full = F.sum("most").over(filling.rowsBetween(Window.unboundedPreceding, -1))
    open_weight = F.sum("weight").over(filling.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    return (sources.withColumn("weight", weight.cast("double"))
            .withColumn("most", F.col("source_size") * F.lit(float(limit)))
            .withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(full, F.lit(0.0)))
                        / open_weight)
            .withColumn("target", F.least("most", F.col("weight") * F.max("level").over(everything)))
            .drop("most", "level"))


def schedule(sources: DataFrame, slots: int) -> DataFrame:
    """(kind, block, slot): the slot in which the n-th block of each source stands.

    ``sources`` holds kind and blocks, the number of blocks that the source gives.
    """
    by_name = Window.orderBy("kind")
    share = F.sum("blocks").over(by_name) / F.sum("blocks").over(Window.partitionBy())
    cell = F.floor(F.col("low") * CELLS), F.floor(F.col("high") * CELLS)
    parts = (sources.where("blocks > 0").withColumn("high", share)
             .withColumn("low", F.coalesce(F.lag("high").over(by_name), F.lit(0.0)))
             .select("kind", "low", "high", F.explode(F.sequence(*cell)).alias("cell")))
    number = F.col("slot")
    point = (F.floor(number / DIGIT) * F.lit(DIGIT * GOLDEN % 1) + (number % DIGIT) * F.lit(GOLDEN)) % 1
    points = (sources.sparkSession.range(slots).withColumnRenamed("id", "slot")
              .withColumn("point", point).withColumn("cell", F.floor(F.col("point") * CELLS)))
    dealt = stored(points.join(parts, "cell").where("point >= low and point < high")
                   .select("kind", "slot", F.floor(number / STRETCH).alias("stretch")), "mixing-slots")
    return (running_total(dealt, "kind", "stretch", ["slot"], F.lit(1), "block")
            .select("kind", "block", "slot"))


def mix_order(doc_id: Column, size: Column, seed: int = 0) -> Column:
    """What ``mix_sources`` sorts the documents of a source by; documents that agree in it are taken alike."""
    mixed = F.xxhash64(doc_id, size, F.lit(seed))
    return F.struct(hash_bucket(mixed).alias("bucket"), mixed.alias("mixed"), doc_id.isNotNull().alias("known"),
                    doc_id.alias("id"), size.alias("words"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), limit: int = 3,
                block_words: int = 1024, least_slots: int = 1 << 17, seed: int = 0) -> DataFrame:
    """The mix as pieces of documents: at least one row for each row of ``docs``.

    Takes doc_id, source and text; other columns are ignored.  Returns doc_id,
    source, size (words), source_size and target (words), bucket and row (they
    tell equal rows apart), and for each piece its slot in the mix, its first
    word in the document and its number of words.  A document that the mix
    leaves out has one row with null in these three.  Each source gives its
    target, rounded down to whole words.

    Blocks hold ``block_words`` words, fewer where the corpus would otherwise
    fill less than ``least_slots`` slots.  Blocks for which the schedule has no
    slot left follow after its end.  Null and empty texts have size 0 and are
    never taken.  Rows without a source form one source.  Repeated rows count
    as documents of their own.  An empty table gives an empty mix.
    """
    shuffled = ["mixed", "doc_id", "size"]
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
                   .withColumn("kind", source_key(F.col("source")))
                   .withColumn("mixed", F.xxhash64("doc_id", "size", F.lit(seed)))
                   .withColumn("bucket", hash_bucket(F.col("mixed"))), "mixing-sizes")
    sources = stored(add_targets(sizes.groupBy("kind").agg(F.sum("size").alias("source_size")),
                                 weights, limit), "mixing-targets")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    words = max(1, min(block_words, total // least_slots))
    slots = total // words + 1
    sources = (sources.withColumn("given", F.floor("target"))
               .withColumn("blocks", F.ceil(F.col("given") / words)))

    passes = F.transform(F.sequence(F.lit(0), F.lit(limit - 1)), lambda n: F.struct(
        (n * F.col("source_size") + F.col("start")).alias("low"),
        F.least(n * F.col("source_size") + F.col("start") + F.col("size"), F.col("given")).alias("high")))
    blocks = F.sequence(F.floor(F.col("span.low") / words), F.floor((F.col("span.high") - 1) / words))
    low = F.greatest(F.col("span.low"), F.col("block") * words)
    high = F.least(F.col("span.high"), (F.col("block") + 1) * words)
    pieces = (running_total(sizes, "kind", "bucket", shuffled, F.col("size"), "start")
              .withColumn("row", F.row_number().over(Window.partitionBy("kind", "bucket").orderBy(*shuffled)))
              .join(sources, "kind")
              .withColumn("span", F.explode_outer(F.filter(passes, lambda p: p["high"] > p["low"])))
              .withColumn("block", F.explode_outer(F.when(F.col("span").isNotNull(), blocks)))
              .withColumn("first_word", low - F.col("span.low")).withColumn("words", high - low))
    late = F.when(F.col("block").isNotNull(), F.lit(slots) + F.col("block"))
    return (pieces.join(schedule(sources, slots), ["kind", "block"], "left")
            .select("doc_id", "source", "size", "source_size", "target", "bucket", "row",
                    F.coalesce("slot", late).alias("slot"), "first_word", "words"))


def taken_words(mix: DataFrame) -> DataFrame:
    """One row per document of a mix: the words taken from it, repeats counted, and its first slot."""
    return (mix.groupBy("doc_id", "source", "size", "source_size", "target", "bucket", "row")
            .agg(F.coalesce(F.sum("words"), F.lit(0)).cast("long").alias("taken"),
                 F.min("slot").alias("first_slot"))
            .drop("bucket", "row"))
