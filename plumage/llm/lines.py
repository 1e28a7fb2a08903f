"""Remove passages that occur before: repeated windows of three consecutive sentences or lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumage.llm.common import join_counted, join_marks, marks, stored
from plumage.session import run_folder, temporary_tables, write_table

BLANKS = " \t\r\f\x0b"
#: What parts the sentences of a line: one space (most are ruled out by the letter before them), ...
SPACE = r""" (?<![a-z,] )(?<=[.!?\u2026\u061F\u0964]["'\u201D\u2019\u00BB)\]]{0,2} )(?=\s*\S)"""
#: ... or nothing after a full-width stop.
FULL_WIDTH = r"[\u3002\uFF01\uFF1F]"
SPACE_OR_STOP = rf"{SPACE}|(?<={FULL_WIDTH})(?=\s*[^\s\u300D\u300F\u201D\u2019\uFF09])"


def text_units(text: Column) -> Column:
    """The sentences of a text, with the number of their line; a line break ends a sentence too."""
    # The second pattern takes twice as long.
    parts = lambda line: F.when(line.rlike(FULL_WIDTH), F.split(line, SPACE_OR_STOP, -1)).otherwise(
        F.split(line, SPACE, -1))
    return F.flatten(F.transform(F.split(text, "\n", -1), lambda line, i: F.transform(
        parts(line), lambda part: F.struct(i.alias("line"), part.alias("part")))))


def drop_repeated_lines(docs: DataFrame, least_bytes: int = 40) -> DataFrame:
    """``docs`` with every later occurrence of a passage of three units cut from its text.

    Units are sentences; a line break ends one too.  Each three consecutive
    units form a window; blank ones are passed over and outer blanks ignored.
    Where a window occurs more than once, all occurrences but the first (by
    doc_id, then position) are covered, and covered units are removed.  A line
    goes when nothing of it is left.  The first occurrence of every distinct
    unit stays, so no wording is lost.  Windows of fewer than ``least_bytes``
    bytes, such as closing braces or the numbers of a list, mean nothing alone
    and are no passage.  All columns stay; removed_lines, the
    number of units removed, is added, and takes the place of an input column
    of that name.

    A repeated passage that does not hold three whole units stays.  Null texts
    stay null and short texts as they are.  Rows that share doc_id and text
    count as one document and are cut alike.  A null doc_id is an id of its own
    that sorts first.  An empty table gives no rows.
    """
    solid = lambda units: F.filter(units, lambda x: F.btrim(x["part"], F.lit(BLANKS)) != "")
    key = ["doc_id", F.xxhash64("text").alias("text_hash")]
    window = lambda i: F.struct(i.alias("at"), *[
        h(*[F.col("parts")[i + k] for k in range(3)]).alias(n) for h, n in ((F.xxhash64, "hash"), (F.hash, "check"))])
    parts = F.transform(solid(text_units(F.col("text"))), lambda x: F.btrim(x["part"], F.lit(BLANKS)))
    size = lambda i: sum((F.octet_length(F.col("parts")[i + k]) for k in range(3)), F.lit(0))
    starts = F.filter(F.sequence(F.lit(0), F.size("parts") - 3), lambda i: size(i) >= least_bytes)
    place = F.struct("doc_id", "text_hash", "at")
    covered_folder = run_folder(docs.sparkSession, "lines-covered")
    with temporary_tables(docs.sparkSession):
        windows = stored(
            docs.select(*key, parts.alias("parts"))
            .select("doc_id", "text_hash", F.explode(F.when(F.size("parts") > 2, F.transform(starts, window))).alias("w"))
            .select("doc_id", "text_hash", "w.*"), "lines-windows")
        repeated = stored(windows.groupBy("hash", "check").agg(F.count("*").alias("times"), F.min(place).alias("first"))
                          .where("times > 1"), "lines-repeated")
        covered = write_table(
            join_counted(windows, repeated, ["hash", "check"], "times").where(~place.eqNullSafe(F.col("first")))
            .groupBy("doc_id", "text_hash")
            .agg(F.collect_list("at").alias("starts"))
            .select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"),
                    F.array_sort(F.array_distinct(F.flatten(F.transform(
                        "starts", lambda at: F.array(at, at + 1, at + 2))))).alias("covered")), covered_folder)
    # What stays lies between two covered units; -1 and the number of units close the ends.
    units = F.transform(text_units(F.col("text")), lambda x, i: x.withField("at", i))
    places = F.concat(F.transform(solid(F.col("_units")), lambda x: x["at"]), F.array(F.size("_units")))
    ends = F.concat(F.array(F.lit(-1)), F.transform("covered", lambda k: F.col("_places")[k]),
                    F.array(F.element_at("_places", -1)))
    kept = F.flatten(F.transform(F.sequence(F.lit(1), F.size("_ends") - 1), lambda i: F.slice(
        "_units", F.col("_ends")[i - 1] + 2, F.col("_ends")[i] - F.col("_ends")[i - 1] - 1)))
    before = lambda i: F.col("_kept")[F.greatest(i - 1, F.lit(0))]
    joined = F.array_join(F.transform("_kept", lambda x, i: F.concat(
        F.when(i == 0, "").when(before(i)["line"] != x["line"], "\n")
        .when(before(i)["part"].rlike(f"{FULL_WIDTH}$"), "").otherwise(" "), x["part"])), "")
    others = F.struct(*[f"`{c}`" for c in docs.columns if c != "text"]).alias("others")
    found = F.col("covered").isNotNull()
    columns = ["text" if c == "text" else f"others.`{c}`" for c in docs.columns if c != "removed_lines"]
    # Only texts that may have covered units are sent to meet them.
    rows, own = docs.select("doc_id", "text", others), F.xxhash64("doc_id", F.xxhash64("text"))
    marked = marks(covered.select(F.xxhash64("_id", "_hash")))
    cut = (join_marks(rows, own, marked, "left_semi")
           .join(covered, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")
           .withColumn("_units", F.when(found, units))
           .withColumn("_places", F.when(found, places))
           .withColumn("_ends", F.when(found, ends))
           .withColumn("_kept", F.when(found, kept))
           .withColumn("text", F.when(found, joined).otherwise(F.col("text")))
           .withColumn("removed_lines", F.when(found, F.size("covered")).otherwise(0))
           .select(*columns, "removed_lines"))
    return join_marks(rows, own, marked, "left_anti").select(*columns, F.lit(0).alias("removed_lines")).unionByName(cut)
