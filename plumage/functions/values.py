"""Per-value cleaning expressions: category fill, hex colours, numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumage.schema import MISSING_LEVEL

# An optional sign and one or more ASCII hex digits, nothing else.
HEX_PATTERN = r"^[+-]?[0-9a-fA-F]+\z"
# A whole decimal integer, optionally signed.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# A decimal number with an optional type letter, NaN or an infinity, between white space.
NUMBER_PATTERN = (r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?[df]?|nan|inf|infinity)\s*\z")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fill_missing(c: Column | str, level: str = MISSING_LEVEL) -> Column:
    """Null or empty text becomes ``level``; anything else, white space included, is kept."""
    c = _col(c)
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(level))


def hex_to_int(c: Column | str) -> Column:
    """Signed base-16 text to a 32-bit integer; malformed or out-of-range text gives 0."""
    c = _col(c)
    digits = F.regexp_replace(c, r"^[+-]?0*", "")
    well_formed = c.rlike(HEX_PATTERN) & (F.length(digits) <= 8)
    magnitude = F.conv(F.when(digits == "", F.lit("0")).otherwise(digits), 16, 10).cast("bigint")
    signed = F.when(c.startswith("-"), -magnitude).otherwise(magnitude)
    return F.coalesce(F.when(well_formed, signed.try_cast("int")), F.lit(0))


def to_double(c: Column | str) -> Column:
    """Tolerant numeric cast: decimal text, NaN and infinities parse, other text is null.

    Spark's cast alone would also read hexadecimal floats and no signed NaN.
    """
    plain = F.regexp_replace(_col(c), r"^\s+|\s+\z", "")
    return F.when(plain.rlike(r"(?i)^[+-]nan\z"), F.lit(float("nan"))).when(
        plain.rlike(NUMBER_PATTERN), plain.try_cast("double"))


def whole_integer(c: Column | str) -> Column:
    """64-bit integer of text holding exactly a signed whole number, else null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))
