"""CSV parsing of repaired export records.

A record is one line of text.  Its fields are split at the commas outside
double quotes, wherever in a field the quotes stand; records of any number of
fields parse.  Column names come from each file's header line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumage.schema import EXPORT_COLUMNS, RECORD_WIDTH, USED_COLUMNS

CSV_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "mode": "PERMISSIVE", "lineSep": "\n",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
#: Types tried for a column, in this order; text that fits none stays text.
INFERRED_TYPES = ("int", "bigint", "double", "timestamp", "boolean")


def fields(record: Column | str, width: int = RECORD_WIDTH) -> Column:
    """``array<string>`` of the first ``width`` CSV fields of a record, empty ones null.

    A quoted field loses its outer quotes, and doubled quotes inside become
    one.  A quote that never closes reaches to the end of the record.
    """
    record = F.col(record) if isinstance(record, str) else record
    # Every other piece between quotes lies outside them.  A record holds no line feed, so
    # line feeds can mark the ends of fields.
    pieces = F.transform(F.split(record, '"', -1), lambda piece, i: F.when(
        i % 2 == 0, F.translate(piece, ",", "\n")).otherwise(piece))
    raw = F.slice(F.split(F.array_join(pieces, '"'), "\n", width + 1), 1, width)

    def value(field: Column) -> Column:
        closed = field.endswith('"') & (F.regexp_count(field, F.lit('"')) % 2 == 0)
        inner = F.substring(field, F.lit(2), F.length(field) - F.when(closed, 2).otherwise(1))
        plain = F.when(field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
        return F.nullif(plain, F.lit(""))
    return F.transform(raw, value)


def count_fields(record: Column | str) -> Column:
    """The number of fields that ``fields`` finds in a record: 1 and its commas outside of quotes."""
    outside = F.filter(F.split(record, '"', -1), lambda piece, i: i % 2 == 0)
    return 1 + F.regexp_count(F.array_join(outside, ""), F.lit(","))


def header_names(lines: DataFrame, width: int = RECORD_WIDTH) -> DataFrame:
    """``(file, names)`` from line 1 of each file."""
    return lines.where(F.col("line_no") == 1).select("file", fields("line", width).alias("names"))


def check_headers(headers: DataFrame, required: Sequence[str] = USED_COLUMNS) -> None:
    """Raise when a file's header lacks one of the ``required`` columns."""
    missing = F.array_except(F.array(*[F.lit(c) for c in required]), F.col("names"))
    bad = headers.where(F.size(missing) > 0).select("file", missing.alias("missing")).limit(5)
    rows = bad.collect()
    if rows:
        detail = "; ".join(f"{r.file}: {', '.join(r.missing)}" for r in rows)
        raise ValueError(f"export header lacks used columns ({detail})")


def parse_records(records: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS,
                  width: int = RECORD_WIDTH, keep: Sequence[str] = ("file", "first_line"),
                  required: Sequence[str] = USED_COLUMNS, header: str = "header") -> DataFrame:
    """``keep..., columns...`` with each column taken by name from the record's header.

    ``records`` carry their file's header line (``repair_records(...,
    with_header=True)``), so no join on the file is needed and a file holding
    a large share of all records is parsed by every task that holds a piece
    of it.  A header lacking one of the ``required`` columns stops the job
    with an error naming them.
    """
    # Parse the record and its header exactly once each, inside a generator:
    # later filters on the parsed columns stop at its output instead of
    # re-parsing the text once per reference.
    once = records.select(*keep, F.inline(F.array(F.struct(
        fields("record", width).alias("_p"), fields(header, width).alias("_h")))))
    wanted = F.array(*[F.lit(c) for c in columns])
    # A column that the header lacks has position -1, which gives null.
    positions = F.transform(wanted, lambda n: F.array_position("_h", n).cast("int") - 1)
    missing = F.array_join(F.array_except(F.array(*[F.lit(c) for c in required]), "_h"), ", ")
    located = once.select(*keep, "_p", positions.alias("_pos"), missing.alias("_missing"))
    # The check is a filter, which stays whatever columns are used later.
    stop = F.raise_error(F.concat(F.lit("export header lacks used columns: "), F.col("_missing")))
    return (located.where(F.when(F.col("_missing") == "", F.lit(True)).otherwise(stop))
            .select(*keep, *[F.when(F.col("_pos")[i] >= 0, F.get("_p", F.col("_pos")[i])).alias(c)
                             for i, c in enumerate(columns)]))


def read_records(spark: SparkSession, path: str, columns: Sequence[str] = EXPORT_COLUMNS) -> DataFrame:
    """Repaired records, one per line, as a table of strings."""
    lines = spark.read.option("lineSep", "\n").text(path)
    once = lines.select(F.inline(F.array(F.struct(fields("value", len(columns)).alias("_p")))))
    return once.select(*[F.get("_p", F.lit(i)).alias(c) for i, c in enumerate(columns)])


def read_csv(spark: SparkSession, path: str, columns: Sequence[str] = EXPORT_COLUMNS,
             header: bool = False, multi_line: bool = False) -> DataFrame:
    """CSV files as an explicit all-string table (no inference).

    ``multi_line`` lets quoted fields span lines, for files that were not
    repaired; each such file is then read by a single task.
    """
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    return (spark.read.options(**CSV_OPTIONS).option("header", header)
            .option("multiLine", multi_line).schema(schema).csv(path))


def infer_types(df: DataFrame) -> DataFrame:
    """``df`` with each text column cast to the first of INFERRED_TYPES that all its values fit.

    Colour codes such as ``000123`` or ``1E5`` turn into numbers this way, so
    the cleaning rules start from text; this view is for exploring an export.
    """
    fits = df.agg(*[F.bool_and(F.col(c).isNull() | F.col(c).try_cast(kind).isNotNull()).alias(f"{i}_{kind}")
                    for i, c in enumerate(df.columns) for kind in INFERRED_TYPES],
                  *[F.count(c).alias(f"{i}_known") for i, c in enumerate(df.columns)]).first()
    kind = lambda i: next((k for k in INFERRED_TYPES if fits[f"{i}_known"] and fits[f"{i}_{k}"]), "string")
    return df.select(*[F.col(c).try_cast(kind(i)).alias(c) for i, c in enumerate(df.columns)])
