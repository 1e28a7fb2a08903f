"""Ordered scans of files: physical lines with stable positions, field counts."""

from __future__ import annotations

import re

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plumage.session import run_folder, write_table

# Consecutive positions of a file handled by one window partition in the
# order-dependent record repairs.
CHUNK = 1 << 16


def path_part(folder: str) -> str:
    """The path of ``folder`` without scheme and authority, without a trailing slash."""
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", folder).rstrip("/")


def relative_path(url: Column, folder: str) -> Column:
    """The path below ``folder`` of a file's URL, with its percent escapes decoded."""
    path = F.url_decode(F.replace(url, F.lit("+"), F.lit("%2B")))
    root = path_part(folder) + "/"
    return F.substring(path, F.instr(path, F.lit(root)) + len(root), F.length(path))


def read_lines(spark: SparkSession, folder: str, glob: str | None = None,
               files: Sequence[str] | None = None) -> DataFrame:
    """``(file, line_no, line)`` for every physical line of the files under ``folder``.

    Lines are split at line feeds only, so a carriage return stays part of its
    line.  ``file`` is the path relative to ``folder``; ``line_no`` counts
    from 1 in file order and does not depend on how files are split into
    tasks: each line is keyed by its file block and its row id, which is
    consecutive within a block, and blocks get their offsets from a small
    per-block table.

    The keyed lines are written once to the shared checkpoint folder, and both
    the block table and the result come from that copy.  A second scan of the
    files could cut them into other blocks, for instance because executors came
    or went in between, and would not fit the first one's offsets.  ``files``
    narrows the scan to these paths.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    # A path is read as a pattern, so the signs of patterns in it are escaped.
    paths = folder if files is None else [re.sub(r"([\\*?\[\]{}])", r"\\\1", f) for f in files]
    scan = write_table(reader.text(paths).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line")), run_folder(spark, "lines"))
    blocks = scan.groupBy("_path", "_block").agg(F.min("_row").alias("_first"),
                                                 F.count(F.lit(1)).alias("_lines"))
    before = (Window.partitionBy("_path").orderBy("_block")
              .rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.withColumn("_offset", F.coalesce(F.sum("_lines").over(before), F.lit(0)))
    blocks = write_table(blocks.select("_path", "_block", "_first", "_offset"), run_folder(spark, "blocks"))
    return (scan.join(blocks, ["_path", "_block"])
            .select(relative_path(F.col("_path"), folder).alias("file"),
                    (F.col("_offset") + F.col("_row") - F.col("_first") + 1).alias("line_no"),
                    "line"))


def field_stats(line: Column | str) -> dict[str, Column]:
    """Quote-aware comma counts of one line.

    ``even``: commas with an even number of double quotes after them in the
    line; ``odd``: the other commas; ``quotes_odd``: whether the line holds an
    odd number of quotes.  The field count of the line alone is ``1 + even``.
    """
    line = F.col(line) if isinstance(line, str) else line
    pieces = F.split(line, '"', -1)
    n = F.size(pieces)
    per_piece = F.transform(pieces, lambda p, k: F.when(
        (n - 1 - k) % 2 == 0, F.length(p) - F.length(F.replace(p, F.lit(","), F.lit(""))))
        .otherwise(F.lit(0)))
    even = F.aggregate(per_piece, F.lit(0), lambda acc, x: acc + x)
    total = F.length(line) - F.length(F.replace(line, F.lit(","), F.lit("")))
    return {"even": even, "odd": total - even, "quotes_odd": (n - 1) % 2 == 1}


def field_count(line: Column | str) -> Column:
    """1 plus the commas that have an even number of double quotes after them."""
    return (F.lit(1) + field_stats(line)["even"]).cast("int")
