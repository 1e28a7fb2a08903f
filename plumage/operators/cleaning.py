"""Cleaning of profile records: projection, casts, label filter, derived columns.

``clean_profiles`` composes the steps into one narrow plan after the scan:
the label allow-list and the null tests on raw text columns are written first
so that they reach the Parquet scan as pushed filters, and all thirteen
derived columns are added in a single projection.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plumage.functions.dates import CENTURY_START, calendar_columns
from plumage.functions.values import fill_missing, hex_to_int, to_double
from plumage.schema import (
    CALENDAR_COLUMNS, CATEGORY_COLUMN, CLASSES, CLEAN_COLUMNS, COLOR_COLUMNS, DATE_PREFIXES,
    KEY, LABEL, NUMERIC_COLUMNS, USED_COLUMNS,
)


#: Columns that a record must have before any conversion.
REQUIRED_TEXTS = (LABEL, "text", "description", "created", "tweet_created")


def project_columns(df: DataFrame, key: str = KEY,
                    columns: Sequence[str] = USED_COLUMNS) -> DataFrame:
    """The record key and the columns the job uses, values unchanged."""
    return df.select(key, *columns)


def cast_numeric(df: DataFrame, columns: Iterable[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Replace each named text column by its tolerant double cast."""
    return df.withColumns({c: to_double(c) for c in columns})


def keep_labels(df: DataFrame, label: str = LABEL,
                classes: Sequence[str] = CLASSES) -> DataFrame:
    """Rows whose label equals one of ``classes`` exactly."""
    return df.where(F.col(label).isin(*classes))


def derived_columns(compat: bool = False, century_start: int = CENTURY_START,
                    category: str = CATEGORY_COLUMN, colors: Iterable[str] = COLOR_COLUMNS,
                    dates: Iterable[tuple[str, str]] = DATE_PREFIXES) -> dict[str, Column]:
    """The filled category, integer colours and prefixed calendar parts, by name."""
    out: dict[str, Column] = {category: fill_missing(category)}
    out.update({c: hex_to_int(c) for c in colors})
    for source, prefix in dates:
        out.update(calendar_columns(source, prefix, compat, century_start))
    return out


def derive_columns(df: DataFrame, compat: bool = False,
                   century_start: int = CENTURY_START) -> DataFrame:
    """Add or replace the thirteen derived columns in one projection."""
    return df.withColumns(derived_columns(compat, century_start))


def not_missing(df: DataFrame, columns: Iterable[str]) -> Column:
    """True where none of ``columns`` is null, nor NaN for floating columns."""
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    cond = F.lit(True)
    for c in columns:
        test = F.col(c).isNotNull()
        if isinstance(types[c], (T.DoubleType, T.FloatType)):
            test = test & ~F.isnan(F.col(c))
        cond = cond & test
    return cond


def drop_incomplete(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop rows holding a null, or a NaN in a floating column, in any of ``columns``.

    Written as plain predicates (not ``na.drop``) so that the null tests on
    scanned columns are pushed into the file scan.
    """
    return df.where(not_missing(df, list(columns) if columns is not None else df.columns))


def clean_profiles(df: DataFrame, classes: Sequence[str] | None = CLASSES,
                   compat: bool = False, century_start: int = CENTURY_START,
                   passthrough: Sequence[str] = ()) -> DataFrame:
    """Cleaned profile records: the twenty-one columns of ``CLEAN_COLUMNS``.

    Keeps rows whose label is in ``classes`` (no filter when ``None``), casts
    the count columns, fills the time zone, converts colours, expands both
    dates, and drops rows with a missing label, text, description, date or
    count.  ``passthrough`` names extra columns carried to the output.
    """
    out = df.select(KEY, *USED_COLUMNS, *passthrough)
    if classes is not None:
        out = keep_labels(out, classes=classes)
    out = drop_incomplete(out, REQUIRED_TEXTS)
    out = cast_numeric(out)
    out = drop_incomplete(out, NUMERIC_COLUMNS)
    out = out.withColumns(derived_columns(compat, century_start))
    return out.select(*CLEAN_COLUMNS, *passthrough)


def loss_reason(classes: Sequence[str] = CLASSES) -> Column:
    """Why ``clean_profiles`` drops a raw record: ``bad_label``, or ``incomplete`` with the missing columns; null if it stays."""
    number = lambda c: F.nanvl(to_double(c), F.lit(None).cast("double"))
    missing = [F.when((number(c) if c in NUMERIC_COLUMNS else F.col(c)).isNull(), F.lit(c))
               for c in (*REQUIRED_TEXTS[1:], *NUMERIC_COLUMNS)]
    names = F.concat_ws(", ", *missing)
    return (F.when(~F.coalesce(F.col(LABEL).isin(*classes), F.lit(False)), F.lit("bad_label"))
            .when(names != "", F.concat(F.lit("incomplete: "), names)))


def clean_without_labels(df: DataFrame, compat: bool = False) -> DataFrame:
    """Every record through the cleaning rules, no allow-list, incomplete rows dropped."""
    out = cast_numeric(df.select(KEY, *USED_COLUMNS))
    out = out.withColumns(derived_columns(compat)).select(*CLEAN_COLUMNS)
    return drop_incomplete(out)


def fold_copies(df: DataFrame) -> DataFrame:
    """Rows that are equal in all columns as one row, with their number in ``copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))


def preview(df: DataFrame, n: int = 10, order: Sequence[str] = (KEY,)) -> DataFrame:
    """A repeatable preview: the first ``n`` rows by ``order`` (a distributed top-k)."""
    return df.orderBy(*order).limit(n)


__all__ = [
    "CALENDAR_COLUMNS", "cast_numeric", "clean_profiles", "clean_without_labels",
    "derive_columns", "derived_columns", "drop_incomplete", "fold_copies", "keep_labels", "loss_reason", "not_missing",
    "preview", "project_columns",
]
