"""The prefix trie of conversations: which beginnings they share, and what sharing them saves.

The trie is peeled from its deepest level up.  At each depth the conversations
that end there join the nodes left over from below; equal sequences of turns
are one node.  Each node then loses its last turn and is grouped again as a
child of the next level.  All figures of a node add up from those of its
children, so they are complete the moment the node is found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumage.llm.common import join_counted, stored
from plumage.session import run_folder, write_table

#: Ids are gathered in groups of so many consecutive numbers.
SPAN = 1 << 16
NO_ENDS = hashlib.sha256(b"").hexdigest()


def _pair(*columns: Column | str) -> list[Column]:
    """Two 64-bit hashes, which tell apart any number of rows."""
    return [F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b")]


def ordered_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation's turns in order, as hashes and text lengths.

    Takes conv_id, turn, role and text; other columns are ignored.  Each turn
    becomes a struct of two hashes of role and text, and the bytes of its text.
    A null turn number comes first; turns with equal numbers are ordered by
    their hashes, so repeated rows are turns of their own.  A null role or text
    counts as empty.  Rows without conv_id are left out.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn",
                    F.struct(*_pair(role, text), F.octet_length(text).cast("long").alias("bytes")).alias("said"))
    return (conversations.where("conv_id is not null").select("conv_id", turn.alias("turn"))
            .groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: t["said"]).alias("turns")))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per key of the texts that follow each other, joined by commas."""
    key, digest = None, None
    row = lambda: pa.RecordBatch.from_pylist([{"a": key[0], "b": key[1], "ends_sha256": digest.hexdigest()}])
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch[c].to_pylist() for c in ("a", "b", "ids")), strict=True):
            if (a, b) == key:
                digest.update(b"," + ids.encode())
                continue
            if key is not None:
                done.append(row())
            key, digest = (a, b), hashlib.sha256(ids.encode())
        yield from done
    if key is not None:
        yield row()


def end_digests(threads: DataFrame) -> DataFrame:
    """(a, b, ends_sha256) for each distinct list of turns: the digest of the ids that have it.

    Ids are gathered in spans of ``SPAN`` numbers, so however many conversations
    are equal, no list exceeds that; a task then reads the spans one by one.
    """
    spans = (threads.select("conv_id", *_pair("turns"), F.floor(F.col("conv_id") / SPAN).alias("span"))
             .groupBy("a", "b", "span")
             .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    return (spans.repartition("a", "b").sortWithinPartitions("a", "b", "span")
            .mapInArrow(_digests, "a long, b long, ends_sha256 string"))


def shared_depth(threads: DataFrame) -> int:
    """A depth below which no two rows of ``threads`` agree: less than twice the smallest such depth."""
    depth = 1
    while not (threads.where(F.size("turns") >= depth).groupBy(F.slice("turns", 1, depth).alias("turns"))
               .count().where("count > 1").isEmpty()):
        depth *= 2
    return depth - 1


def prefix_trie(threads: DataFrame) -> DataFrame:
    """One row for every distinct beginning of the conversations (conv_id, turns), the empty one included.

    ``turns`` is a list as ``ordered_turns`` makes it; it may be empty.  Ids must be unique and not null.

    conv_id         smallest id of the conversations that begin so (the members)
    depth           number of turns; 0 for the root
    parent_conv_id  conv_id of the node one turn shorter; null for the root
    n_convs         members
    n_children      nodes one turn longer
    n_leaves        childless nodes from this one down, itself included
    saved_tokens    from this one down, itself included: each node's members but one
                    times the bytes of its last text
    ends_sha256     SHA-256 of the ids of the members that end here, ascending, joined by commas

    Levels are peeled one by one only down to the depth at which conversations
    still agree.  What lies deeper belongs to one distinct conversation each
    and is peeled at once, so a single very long conversation costs nothing.
    An empty table gives no rows.
    """
    threads = stored(threads.select("conv_id", "turns"), "trie-threads")
    distinct = stored(threads.groupBy("turns").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")),
                      "trie-distinct")
    top = shared_depth(distinct)

    # What lies deeper than ``top``: sums over the later turns of the same conversation.
    figures = ["conv_id", "n_convs", "n_leaves", "saved_tokens"]
    later = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    last = F.col("depth") == F.size("turns")
    deep = stored(
        distinct.where(F.size("turns") > top)
        .select("*", F.posexplode(F.slice("turns", top + 1, F.size("turns"))).alias("at", "said"))
        .withColumn("depth", F.col("at") + top + 1)
        .withColumn("saved_tokens", F.sum((F.col("n_convs") - 1) * F.col("said.bytes")).over(later))
        .select(F.when(last, F.col("turns")).alias("turns"), F.when(F.col("at") == 0, F.slice("turns", 1, top)).alias("above"),
                F.when(F.col("at") > 0, F.col("conv_id")).alias("parent_conv_id"), "depth",
                F.when(last, 0).otherwise(1).cast("long").alias("n_children"),
                *[F.lit(1).cast("long").alias(c) if c == "n_leaves" else c for c in figures]), "trie-deep")

    levels = run_folder(threads.sparkSession, "trie-levels")
    zero = F.lit(0).cast("long")
    left = deep.where("above is not null").select(F.col("above").alias("turns"), *figures, F.lit(1).alias("child"))
    for depth in range(top, -1, -1):
        ending = distinct.where(F.size("turns") == depth).select(
            "turns", *[zero.alias(c) if c in ("n_leaves", "saved_tokens") else c for c in figures], F.lit(0).alias("child"))
        last_bytes = F.col("turns")[depth - 1]["bytes"] if depth else zero
        level = write_table(
            left.unionByName(ending).groupBy("turns")
            .agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("child").alias("n_children"),
                 F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
            .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * last_bytes),
            f"{levels}/depth={depth}")
        left = level.select(F.slice("turns", 1, max(depth - 1, 0)).alias("turns"), *figures, F.lit(1).alias("child"))

    shared = threads.sparkSession.read.parquet(levels)
    above = F.when(F.col("depth") > 0, F.slice("turns", 1, F.greatest(F.col("depth") - 1, F.lit(0))))
    nodes = stored(shared.withColumn("above", above).withColumn("parent_conv_id", F.lit(None).cast("long"))
                   .unionByName(deep)
                   .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                           *[F.when(F.col(c).isNotNull(), h).alias(prefix + name) for c, prefix in (("turns", ""), ("above", "above_"))
                             for name, h in zip("ab", _pair(c), strict=True)]), "trie-nodes")
    parents = nodes.where(F.col("depth") <= top).select(
        F.col("a").alias("above_a"), F.col("b").alias("above_b"), F.col("conv_id").alias("parent"),
        F.col("n_children").alias("times"))
    known = nodes.where("above_a is null").withColumn("parent", F.col("parent_conv_id"))
    placed = join_counted(nodes.where("above_a is not null"), parents, ["above_a", "above_b"], "times").drop("times")
    return (known.unionByName(placed).join(end_digests(threads), ["a", "b"], "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), F.col("parent").alias("parent_conv_id"),
                    "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")))
