"""Cut a corpus into shards of equal size with a k-d tree over its metadata.

Documents with equal texts form one item, so copies stay in one shard.  The
tree splits the items along the metadata dimension (length, source, language)
that is widest within the node, at the weighted median, until each leaf is one
shard.  Every dimension continues in the text's hash, so a cut can fall inside
one source or language and leaves come out even.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from plumage.llm.common import hash_bucket, running_total, stored

TEXT = ["text_hash", "text_crc32", "size"]
#: An item above 1/LARGE of a shard is placed before the tree is built.
LARGE = 16
#: Bits of a dimension's own value and of the text's hash in a position along the dimension.
VALUE_BITS, HASH_BITS = 12, 20


def positions() -> Column:
    """An item's position along each dimension."""
    top = (1 << VALUE_BITS) - 1
    name = lambda c: F.pmod(F.xxhash64(c), F.lit(top + 1))
    length = F.least(F.floor(F.log2("size") * 64), F.lit(top))
    tie = F.shiftrightunsigned("text_hash", 64 - HASH_BITS)
    return F.array(*[F.shiftleft(value.cast("long"), HASH_BITS) + tie
                     for value in (length, name("source"), name("lang"))])


def place_large(large: list[Row], shards: int, share: float) -> tuple[list[tuple], list[float]]:
    """Give each large item to the shard with the most room, largest first.

    An item that exceeds a whole shard is dealt in parts.  Returns the items
    with their shards, and the bytes placed in each shard.
    """
    load, homes = [0.0] * shards, []
    for item in sorted(large, key=lambda r: (-r["bytes"], *(r[c] for c in TEXT))):
        parts = -(-item["bytes"] * LARGE // int(share + 1)) if item["bytes"] > share else 1
        parts, own = max(1, min(parts, item["copies"])), []
        for _ in range(parts):
            own.append(min(range(shards), key=load.__getitem__))
            load[own[-1]] += item["bytes"] / parts
        homes.append((*(item[c] for c in TEXT), own))
    return homes, load


def split_level(items: DataFrame, room: list[float]) -> DataFrame:
    """The cut of every node: (low, high, axis, cut) for nodes of shards low to high - 1.

    The left half takes as large a part of the node's bytes as its shards have
    of the node's room.  Two histograms find the cut, the second one within the
    bucket of the first.
    """
    node, upto = ["low", "high"], F.array(*[F.lit(float(sum(room[:i]))) for i in range(len(room) + 1)])
    at = lambda c: F.element_at(upto, c.cast("int") + 1)
    middle = F.floor((F.col("low") + F.col("high")) / 2)
    left = (at(middle) - at(F.col("low"))) / F.greatest(at(F.col("high")) - at(F.col("low")), F.lit(1e-9))
    widths = [F.shiftright(F.max(F.col("position")[i]), HASH_BITS)
              - F.shiftright(F.min(F.col("position")[i]), HASH_BITS) for i in range(3)]
    nodes = (items.groupBy(*node).agg(F.array(*widths).alias("widths"), F.sum("bytes").alias("node_bytes"))
             .select(*node, (F.col("node_bytes") * left).alias("wanted"),
                     (F.array_position("widths", F.array_max("widths")) - 1).cast("int").alias("axis")))
    along = (items.join(nodes, node)
             .withColumn("at", F.element_at("position", F.col("axis") + 1)))
    by, keys = Window.partitionBy(*node), [*node, "axis", "wanted"]
    coarse = (along.groupBy(*keys, F.shiftright("at", 16).alias("part")).agg(F.sum("bytes").alias("b"))
              .withColumn("upto", F.sum("b").over(by.orderBy("part")))
              .where(F.col("upto") >= F.col("wanted"))
              .groupBy(*keys).agg(F.min(F.struct("part", (F.col("upto") - F.col("b")).alias("below"))).alias("p"))
              .select(*keys, "p.part", "p.below"))
    fine = (along.join(coarse.select(*node, "part", "below"), node)
            .where(F.shiftright("at", 16) == F.col("part"))
            .groupBy(*node, "axis", "wanted", "below", "at").agg(F.sum("bytes").alias("b"))
            .withColumn("upto", F.col("below") + F.sum("b").over(by.orderBy("at")))
            .withColumn("off", F.abs(F.col("upto") - F.col("wanted")))
            .withColumn("before", F.abs(F.col("upto") - F.col("b") - F.col("wanted"))))
    nearest = F.min(F.struct(F.least("off", "before"), F.when(F.col("off") <= F.col("before"), F.col("at"))
                             .otherwise(F.col("at") - 1).alias("cut")))
    return fine.groupBy(*node, "axis").agg(nearest.alias("n")).select(*node, "axis", "n.cut")


def shard_corpus(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Each document's shard and its slot there, shards being equal in bytes.

    Takes doc_id, text, source and lang; other columns are ignored.  Returns
    doc_id, size (UTF-8 bytes of the text, plus 1), text_crc32, shard from 0,
    and slot, which counts the rows of a shard from 0 without gaps.

    Equal texts share a shard, unless together they exceed one shard; then they
    are dealt by doc_id.  Null texts count as empty.  Null sources and
    languages are values of their own.  Repeated rows keep a slot each.  An
    empty table gives no rows.  At most 2 * shards * LARGE items are large by
    bytes or copies; only these reach the driver and are broadcast.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select("doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"),
                              F.xxhash64(text).alias("text_hash")), "sharding-rows")
    items = stored(rows.groupBy(*TEXT).agg(F.sum("size").alias("bytes"), F.count("*").alias("copies"),
                                           F.min("source").alias("source"), F.min("lang").alias("lang"))
                   .withColumn("position", positions()), "sharding-items")
    total, copies = items.agg(F.sum("bytes"), F.sum("copies")).first()
    total, copies = total or 0, copies or 0
    grain = shards * LARGE
    is_large = (F.col("bytes") * grain > total) | (F.col("copies") * grain > copies)
    homes, load = place_large(items.where(is_large).collect(), shards, total / shards)
    room = [max(total / shards - x, 0.0) for x in load]

    small = (items.where(~is_large).select(*TEXT, "bytes", "position")
             .withColumn("low", F.lit(0).cast("long")).withColumn("high", F.lit(shards).cast("long")))
    for _ in range((shards - 1).bit_length()):
        cuts = stored(split_level(small.where("high - low > 1"), room), "sharding-cuts")
        middle = F.floor((F.col("low") + F.col("high")) / 2)
        is_left = F.element_at("position", F.col("axis") + 1) <= F.col("cut")
        small = (small.join(cuts, ["low", "high"], "left")
                 .withColumn("middle", middle)
                 .withColumn("new_low", F.when(is_left | F.col("cut").isNull(), F.col("low"))
                             .otherwise(F.col("middle")))
                 .withColumn("high", F.when(is_left, F.col("middle")).otherwise(F.col("high")))
                 .withColumn("low", F.col("new_low")).drop("axis", "cut", "middle", "new_low"))

    spark = docs.sparkSession
    large = spark.createDataFrame(homes, "text_hash long, text_crc32 long, size long, homes array<int>")
    placed = rows.join(F.broadcast(large), TEXT, "left")
    part = F.pmod(F.xxhash64("doc_id"), F.size("homes")).cast("int")
    columns = ["doc_id", "size", "text_crc32", "text_hash"]
    dealt = (placed.where("homes is not null").select(*columns, F.get("homes", part).alias("shard"))
             .unionByName(placed.where("homes is null").drop("homes")
                          .join(small.select(*TEXT, F.col("low").cast("int").alias("shard")), TEXT)
                          .select(*columns, "shard")))
    dealt = stored(dealt.withColumn("bucket", hash_bucket(F.xxhash64("doc_id"))), "sharding-dealt")
    return (running_total(dealt, "shard", "bucket", ["doc_id", "text_hash"], F.lit(1), "slot")
            .select("doc_id", "size", "text_crc32", "shard", "slot"))
