"""Repair of export records broken across physical lines.

Two rules are offered over an ordered line table ``(file, line_no, line)``:

``repair_records`` (default) follows the quotes: a record takes in following
lines while it holds an odd number of double quotes, and each inner line
break becomes a marker.  Nothing is lost; unquoted breaks are not rejoined.

``repair_records_compat`` is the historic field-count rule: a line of at
least ``min_fields`` fields passes unchanged and discards any pending
fragment; shorter lines are joined with the marker until the buffer reaches
``min_fields``; a fragment left at the end of a file is lost.
``repair_rejects`` returns what that rule loses.

Both are two-pass segmented scans.  Lines are cut into chunks of ``CHUNK``
consecutive positions of a file.  Pass one sums up each chunk, from which a
small per-chunk table of carried state is derived.  Pass two assembles the
records inside each chunk; only those that cross a chunk boundary are
regrouped.  No task ever holds a whole file unless one record spans it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plumage.schema import LINE_BREAK_MARKER, RECORD_WIDTH
from plumage.sources.scan import CHUNK, field_stats

_BEFORE = (Window.unboundedPreceding, -1)


def _chunked(lines: DataFrame, chunk: int) -> DataFrame:
    return lines.withColumn("_chunk", F.floor(F.col("line_no") / chunk))


def _chunk_window() -> Window:
    return Window.partitionBy("file").orderBy("_chunk").rowsBetween(*_BEFORE)


def _line_window() -> Window:
    return Window.partitionBy("file", "_chunk").orderBy("line_no").rowsBetween(*_BEFORE)


def _joined(items: Column, marker: str) -> Column:
    return F.array_join(F.transform(F.array_sort(items), lambda x: x["line"]), marker)


# Quote-following repair ------------------------------------------------

def _quote_keys(lines: DataFrame, chunk: int, skip_header: bool) -> DataFrame:
    """Each line with ``first_line`` (start of its record) and its chunk's carried state.

    With ``skip_header`` line 1 counts no quotes and is left out later; its
    text travels to every chunk of its file as ``_header``.
    """
    quotes = F.length("line") - F.length(F.replace(F.col("line"), F.lit('"'), F.lit("")))
    odd = (quotes % 2).cast("int")
    if skip_header:
        odd = F.when(F.col("line_no") == 1, F.lit(0)).otherwise(odd)
    body = _chunked(lines, chunk).withColumn("_odd", odd)
    summary = body.groupBy("file", "_chunk").agg(
        F.sum("_odd").alias("_odds"), F.max(F.when(F.col("_odd") == 1, F.col("line_no"))).alias("_last_odd"),
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("_header_here"))
    before = _chunk_window()
    upto = Window.partitionBy("file").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, 0)
    chunks = summary.select(
        "file", "_chunk", "_odds", "_last_odd",
        (F.coalesce(F.sum("_odds").over(before), F.lit(0)) % 2).alias("_open_in"),
        F.max("_last_odd").over(before).alias("_opener_in"),
        F.first("_header_here", ignorenulls=True).over(upto).alias("_header"))
    inside = _line_window()
    local = body.withColumns({
        "_r": F.coalesce(F.sum("_odd").over(inside), F.lit(0)),
        "_prev_odd": F.max(F.when(F.col("_odd") == 1, F.col("line_no"))).over(inside)})
    keyed = local.join(chunks, ["file", "_chunk"])
    open_before = (F.col("_open_in") + F.col("_r")) % 2 == 1
    first = F.when(~open_before, F.col("line_no")).otherwise(
        F.coalesce(F.col("_prev_odd"), F.col("_opener_in")))
    open_out = (F.col("_open_in") + F.col("_odds")) % 2 == 1
    return keyed.withColumns({"first_line": first, "_start": ~open_before,
                              "_exit_open": open_out})


def repair_records(lines: DataFrame, marker: str = LINE_BREAK_MARKER,
                   skip_header: bool = True, chunk: int = CHUNK,
                   with_header: bool = False, with_lines: bool = False) -> DataFrame:
    """``(file, first_line, record)``, rejoining quoted line breaks with ``marker``.

    ``with_header`` adds ``header``, the text of line 1 of the record's file,
    so that records can be parsed by name without joining on the file.
    ``with_lines`` adds ``lines``, the number of lines the record is made of.
    """
    keyed = _quote_keys(lines, chunk, skip_header)
    if skip_header:
        keyed = keyed.where(F.col("line_no") > 1)
    extra = ["header"] if with_header else []
    keyed = keyed.withColumnRenamed("_header", "header")
    # A start line with an even number of quotes is a whole record by itself.
    alone = F.col("_start") & (F.col("_odd") == 0)
    single = keyed.where(alone & (F.col("line") != "")).select(
        "file", "first_line", F.col("line").alias("record"), *extra, F.lit(1).cast("bigint").alias("lines"))
    pieces = (keyed.where(~alone)
              .groupBy("file", "_chunk", "first_line")
              .agg(_joined(F.collect_list(F.struct("line_no", "line")), marker).alias("record"),
                   F.first("_exit_open").alias("_exit_open"), F.first("_last_odd").alias("_last_odd"),
                   *[F.first(c).alias(c) for c in extra], F.count("*").alias("lines")))
    spans = ((F.floor(F.col("first_line") / chunk) != F.col("_chunk"))
             | (F.col("_exit_open") & (F.col("first_line") == F.col("_last_odd"))))
    whole = pieces.where(~spans).select("file", "first_line", "record", *extra, "lines")
    merged = (pieces.where(spans).groupBy("file", "first_line")
              .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_chunk", "record"))),
                                            lambda x: x["record"]), marker).alias("record"),
                   *[F.first(c).alias(c) for c in extra], F.sum("lines").alias("lines")))
    records = single.unionByName(whole).unionByName(merged)
    return records if with_lines else records.drop("lines")


# Field-count repair ----------------------------------------------------
#
# The rule keeps a buffer of short lines.  What it does next depends on two counts
# only: the buffer's commas that have an even number of quotes after them if an even
# number of quotes follows the buffer, and if an odd number does.  The first is below
# min_fields - 1 while the buffer is open, and the second matters up to there, so a
# buffer has few states: 0 if empty, else 1 + first * min_fields + second.

def _short_lines(lines: DataFrame, min_fields: int, chunk: int) -> DataFrame:
    """The lines with fewer fields than a record; a gap between two of them is a complete line."""
    stats = field_stats("line")
    return _chunked(lines, chunk).select(
        "file", "_chunk", "line_no", "line", stats["even"].alias("even"), stats["odd"].alias("odd"),
        stats["quotes_odd"].alias("swap")).where(1 + F.col("even") < min_fields)


def _chunk_exits(min_fields: int):
    """Per chunk: the buffer's state after its short lines, for each state before them.

    ``opened`` is the line that opened the buffer, -1 if it was open before.  If a
    complete line lies between the short ones, both lists hold one entry only.
    """
    def exits(table: pa.Table) -> pa.Table:
        table = table.sort_by("line_no")
        at, even, odd = (table[c].to_numpy() for c in ("line_no", "even", "odd"))
        swap = table["swap"].to_pylist()
        gaps = np.flatnonzero(np.diff(at) != 1)
        state = np.zeros(1, int) if len(gaps) else np.arange(1 + (min_fields - 1) * min_fields)
        held = state > 0
        first, second = np.where(held, divmod(state - 1, min_fields), 0)
        opened = np.full(len(state), -1)
        for i in range(gaps[-1] + 1 if len(gaps) else 0, len(at)):
            if swap[i]:
                first, second = second, first
            opened = np.where(held, opened, at[i])
            first = np.where(held, first, 0) + even[i]
            second = np.minimum(np.where(held, second, 0) + odd[i], min_fields - 1)
            held = 1 + first < min_fields
        state = np.where(held, 1 + first * min_fields + second, 0)
        return pa.table({"file": table["file"][:1], "_chunk": table["_chunk"][:1],
                         "from": pa.array([at[0]]), "upto": pa.array([at[-1]]),
                         "states": pa.array([state.tolist()], pa.list_(pa.int32())),
                         "opened": pa.array([opened.tolist()], pa.list_(pa.int64()))})
    return exits


def _entry_states(table: pa.Table) -> pa.Table:
    """Per chunk of a file: the buffer's state before its first short line, and the line that opened it."""
    found, state, first, last = [], 0, None, None
    for row in table.sort_by("_chunk").to_pylist():
        if row["from"] != (last or 0) + 1:
            state = 0
        found.append({"file": row["file"], "_chunk": row["_chunk"], "state": state,
                      "opened": first if state else None})
        way = state if len(row["states"]) > 1 else 0
        state, last = row["states"][way], row["upto"]
        if row["opened"][way] >= 0:
            first = row["opened"][way]
    return pa.Table.from_pylist(found, pa.schema([
        ("file", pa.string()), ("_chunk", pa.int64()), ("state", pa.int32()), ("opened", pa.int64())]))


def _chunk_pieces(min_fields: int, marker: str):
    """The buffers of a chunk's short lines: full ones are records, others fragments."""
    def pieces(table: pa.Table) -> pa.Table:
        rows = table.sort_by("line_no").to_pylist()
        state, first_line = rows[0]["state"], rows[0]["opened"]
        first, second = divmod(state - 1, min_fields) if state else (0, 0)
        found, text, last = [], [], rows[0]["line_no"] - 1

        def close(whole: bool) -> None:
            found.append({"file": rows[0]["file"], "first_line": first_line, "last_line": last,
                          "part": rows[0]["_chunk"], "text": marker.join(text), "whole": whole})
            text.clear()

        for row in rows:
            if row["line_no"] != last + 1:
                if text:
                    close(False)
                first_line = None
            last = row["line_no"]
            if first_line is None:
                first_line, first, second = last, 0, 0
            if row["swap"]:
                first, second = second, first
            first, second = first + row["even"], second + row["odd"]
            text.append(row["line"])
            if 1 + first >= min_fields:
                close(True)
                first_line = None
        if text:
            close(False)
        return pa.Table.from_pylist(found, pa.schema([
            ("file", pa.string()), ("first_line", pa.int64()), ("last_line", pa.int64()),
            ("part", pa.int64()), ("text", pa.string()), ("whole", pa.bool_())]))
    return pieces


def _buffers(lines: DataFrame, min_fields: int, marker: str, chunk: int) -> DataFrame:
    """``(file, first_line, last_line, text, whole)`` of every buffer of short lines."""
    short = _short_lines(lines, min_fields, chunk)
    entries = (short.drop("line").groupBy("file", "_chunk").applyInArrow(
        _chunk_exits(min_fields), "file string, _chunk long, `from` long, upto long, "
                                  "states array<int>, opened array<long>")
        .groupBy("file").applyInArrow(_entry_states, "file string, _chunk long, state int, opened long"))
    pieces = short.join(entries, ["file", "_chunk"]).groupBy("file", "_chunk").applyInArrow(
        _chunk_pieces(min_fields, marker), "file string, first_line long, last_line long, part long, "
                                           "text string, whole boolean")
    parts = F.array_sort(F.collect_list(F.struct("part", "text")))
    return pieces.groupBy("file", "first_line").agg(
        F.max("last_line").alias("last_line"), F.max_by("whole", "part").alias("whole"),
        F.array_join(F.transform(parts, lambda p: p["text"]), marker).alias("text"))


def repair_records_compat(lines: DataFrame, min_fields: int = RECORD_WIDTH,
                          marker: str = LINE_BREAK_MARKER, chunk: int = CHUNK) -> DataFrame:
    """``(file, first_line, record)`` by the field-count rule; header line included."""
    complete = lines.where(1 + field_stats("line")["even"] >= min_fields).select(
        "file", F.col("line_no").alias("first_line"), F.col("line").alias("record"))
    return complete.unionByName(_buffers(lines, min_fields, marker, chunk).where("whole")
                                .select("file", "first_line", F.col("text").alias("record")))


def repair_rejects(lines: DataFrame, min_fields: int = RECORD_WIDTH,
                   marker: str = LINE_BREAK_MARKER, chunk: int = CHUNK) -> DataFrame:
    """Fragments the field-count rule discards, with ``complete_line`` or ``end_of_file``."""
    ends = lines.groupBy("file").agg(F.max("line_no").alias("_end"))
    reason = F.when(F.col("last_line") == F.col("_end"), "end_of_file").otherwise("complete_line")
    return (_buffers(lines, min_fields, marker, chunk).where("not whole").join(ends, "file")
            .select("file", "first_line", "last_line", F.col("text").alias("fragment"), reason.alias("reason")))
