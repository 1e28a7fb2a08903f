"""Words that, used together, mark a class of accounts more clearly than each of them alone.

Sets grow word by word: a set can only be frequent in a class if all of its
parts are.  How many words, and so how many sets, reach a share of a class does
not depend on the number of accounts, so the sets to count are a small table
that every task holds.  Each task looks for all of them in its own accounts.
A set that is frequent in a class is so in at least one task's share of it, so
tasks first name such sets, far fewer than all, and only these are counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumage.schema import LABEL
from plumage.session import run_folder, spread, write_table

#: A piece of an account holds about so many texts.
PIECE = 256
#: So many sets are looked for at a time.
SETS = 1 << 16
#: Pieces that a task holds at least; the share of a class in fewer would rule out few sets.
PIECES_PER_TASK = 4000


def _stored(df: DataFrame, name: str) -> DataFrame:
    return write_table(df, run_folder(df.sparkSession, f"word_sets/{name}"))


def account_pieces(df: DataFrame, words: dict[str, str], account: str, label: str) -> DataFrame:
    """``source, label, account, pieces, texts``: the distinct word lists of each account.

    An account with many texts is cut into pieces, each a row of its own.
    """
    lists = F.array(*[F.struct(F.lit(s).alias("source"), F.array_sort(F.array_remove(F.array_distinct(c), "")).alias("words"))
                      for s, c in words.items()])
    key = ["source", "label", "account"]
    texts = _stored(df.where(F.col(account).isNotNull() & F.col(label).isNotNull())
                    .select(F.col(label).alias("label"), F.col(account).alias("account"), F.inline(lists))
                    .where(F.size("words") > 0).distinct(), "texts")
    sizes = texts.groupBy(*key).agg(F.ceil(F.count(F.lit(1)) / PIECE).alias("pieces"))
    return (texts.join(sizes, key).withColumn("piece", F.pmod(F.xxhash64("words"), "pieces"))
            .groupBy(*key, "pieces", "piece").agg(F.collect_list("words").alias("texts")).drop("piece"))


def count_sets(pieces: DataFrame, sets: DataFrame, needed: dict[tuple[str, str], tuple[int, int]] | None = None) -> DataFrame:
    """``source, label, words, class_accounts``: in how many accounts a single text holds all words of a set.

    ``sets`` holds ``source, words``, with equally many words in each.  It must
    be small: every task gets all of it.

    With ``needed``, the accounts that a set needs and the number of pieces for
    each source and label, only a choice of sets is made: ``source, words`` of
    all that can reach it.  If a set stays below a task's share of the needed
    accounts in every task, it stays below their number.
    """
    asked = sets.select("source", "words").toArrow()
    members, places = {}, {}
    for source in asked["source"].unique().to_pylist():
        own = np.flatnonzero(np.array(asked["source"].to_pylist()) == source)
        flat = pa.chunked_array(asked["words"].take(pa.array(own))).combine_chunks().flatten().dictionary_encode()
        sets_of = flat.indices.to_numpy().reshape(len(own), -1).T
        order = np.argsort(sets_of[0], kind="stable")
        places[source] = {w: i for i, w in enumerate(flat.dictionary.to_pylist())}
        starts = np.searchsorted(sets_of[0][order], np.arange(len(places[source]) + 1))
        members[source] = own[order], sets_of[:, order], starts

    def found_in(texts: list[list[str]], source: str) -> np.ndarray:
        """Places of the source's sets that stand in at least one of the texts; eight texts share a byte."""
        place, (_, sets_of, starts) = places[source], members[source]
        has = np.zeros((len(texts), len(place)), bool)
        for row, text in zip(has, texts, strict=True):
            row[[place[w] for w in text if w in place]] = True
        bits = np.packbits(has, axis=0)
        # Only sets whose first word is there.
        asked_for = np.concatenate([np.zeros(0, np.int64), *(np.arange(starts[i], starts[i + 1])
                                                             for i in np.flatnonzero(bits.any(axis=0)))])
        found = [asked_for[:0]]
        for i in range(0, len(asked_for), SETS):
            some = asked_for[i:i + SETS]
            found.append(some[reduce(np.bitwise_and, (bits[:, m[some]] for m in sets_of)).any(axis=0)])
        return np.concatenate(found)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(label: str, account: str | None, numbers: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
            same = lambda v: pa.array([v] * len(numbers), pa.string())
            return pa.RecordBatch.from_arrays([same(label), same(account), pa.array(numbers, pa.int64()),
                                               pa.array(counts, pa.int64())], ["label", "account", "number", "accounts"])
        totals, held = {}, {}
        for batch in batches:
            for row in batch.to_pylist():
                source, label = row["source"], row["label"]
                if source not in places:
                    continue
                found = found_in(row["texts"], source)
                held[source, label] = held.get((source, label), 0) + 1
                if row["pieces"] > 1 and needed is None:  # other pieces may hold the same sets
                    numbers = members[source][0][found]
                    yield rows(label, row["account"], numbers, np.ones(len(numbers)))
                else:
                    totals.setdefault((source, label), np.zeros(len(members[source][0]), np.int64))[found] += 1
        for (source, label), total in totals.items():
            accounts, every = needed[source, label] if needed else (0, 1)
            kept = (total > 0) & (total * every >= accounts * held[source, label])
            yield rows(label, None, members[source][0][kept], total[kept])

    tasks = min(pieces.count() // PIECES_PER_TASK + 1, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    counted = spread(pieces, tasks).mapInArrow(count, "label string, account string, number long, accounts long")
    numbered = pieces.sparkSession.createDataFrame(
        asked.append_column("number", pa.array(np.arange(len(asked)), pa.int64())), "source string, words array<string>, number long")
    if needed is not None:
        return numbered.join(counted.select("number").distinct(), "number", "left_semi").select("source", "words")
    # Pieces of an account count once; sums of whole accounts add up.
    per_account = counted.groupBy("label", "account", "number").agg(
        F.when(F.col("account").isNull(), F.sum("accounts")).otherwise(1).alias("accounts"))
    return (per_account.groupBy("label", "number").agg(F.sum("accounts").alias("class_accounts"))
            .join(numbered, "number").select("source", "label", "words", "class_accounts"))


def _joined(parts: DataFrame) -> DataFrame:
    """Sets of one word more, from frequent ones that differ in their last word only."""
    other = parts.select("source", "label", F.col("words").alias("_other"))
    start = lambda c: F.slice(c, 1, F.size(c) - 1)
    return (parts.select("source", "label", "words")
            .join(other, ["source", "label"]).where((start("words") == start("_other"))
                                                    & (F.element_at("words", -1) < F.element_at("_other", -1)))
            .select("source", "label", F.concat("words", F.slice("_other", -1, 1)).alias("words")))


def _without_one(words: str) -> Column:
    return F.transform(words, lambda w: F.array_remove(words, w))


def class_word_sets(df: DataFrame, words: dict[str, str], least: int = 5, percent: int = 2, account: str = "handle",
                    label: str = LABEL) -> DataFrame:
    """Sets of two or three words whose purity beats that of each word and pair in them.

    ``words`` names the column of word lists of each source.  An account, a
    pair of ``account`` and ``label``, has a set if one of its texts holds all
    of its words.  Purity is the share of such accounts that belong to the
    class; lift divides it by the class's share of all accounts.  A set counts
    if at least ``least`` accounts and ``percent`` percent of the class have it.

    Rows without account or label play no part, nor do empty words; repeated
    rows and words change nothing.  No rows give an empty table.
    """
    known = df.where(F.col(account).isNotNull() & F.col(label).isNotNull())
    sizes = _stored(known.select(account, F.col(label).alias("label")).distinct().groupBy("label")
                    .agg(F.count(F.lit(1)).alias("_class"))
                    .withColumn("_all", F.sum("_class").over(Window.partitionBy())), "sizes")
    pieces = _stored(account_pieces(df, words, account, label), "pieces")

    def frequent(counts: DataFrame, name: str) -> DataFrame:
        both = Window.partitionBy("source", "words")
        return _stored(counts.withColumn("accounts", F.sum("class_accounts").over(both)).join(sizes, "label")
                       .where((F.col("class_accounts") >= least)
                              & (100 * F.col("class_accounts") >= percent * F.col("_class"))), name)

    single = (pieces.select("source", "label", "account", F.explode(F.array_distinct(F.flatten("texts"))).alias("word")).distinct()
              .groupBy("source", "label", F.array("word").alias("words")).agg(F.count(F.lit(1)).alias("class_accounts")))
    levels = [frequent(single, "1")]
    # One row per source and class.
    needed = {(r.source, r.label): (max(least, -(-percent * r["_class"] // 100)), r["count"])
              for r in pieces.groupBy("source", "label").count().join(sizes, "label").collect()}
    for size in (2, 3):
        wider = _joined(levels[-1])
        if size > 2:
            part = wider.select("*", F.explode(_without_one("words")).alias("part"))
            known_parts = levels[-1].select("source", "label", F.col("words").alias("part"))
            wider = (part.join(known_parts, ["source", "label", "part"])
                     .groupBy("source", "label", "words").count().where(F.col("count") == size))
        likely = _stored(count_sets(pieces, wider.select("source", "words").distinct(), needed), f"likely-{size}")
        levels.append(frequent(count_sets(pieces, likely), str(size)))

    every = reduce(DataFrame.unionByName, levels)
    parts = F.array_union(_without_one("words"), F.transform("words", lambda w: F.array(w)))
    smaller = every.select("source", "label", F.col("words").alias("part"), F.col("class_accounts").alias("_k"),
                           F.col("accounts").alias("_n"))
    purer = F.col("class_accounts") * F.col("_n") > F.col("_k") * F.col("accounts")
    figures = ["source", "label", "words", "class_accounts", "accounts", "_class", "_all"]
    return (every.where(F.size("words") > 1).select("*", F.explode(parts).alias("part"))
            .join(smaller, ["source", "label", "part"]).groupBy(*figures).agg(F.every(purer).alias("purer")).where("purer")
            .select("source", F.col("label").alias(label), "words", "class_accounts", "accounts",
                    (F.col("class_accounts") * F.col("_all") / (F.col("accounts") * F.col("_class"))).alias("lift")))
