"""Date text to timestamp and calendar parts, as native column expressions.

Profile exports write dates as ``M/d/yy H:mm`` text.  Two readings exist:

* strict (default): month/day/year hour:minute, nothing else, the date must
  exist;
* compat: the historic lenient reading in which the first field is taken as
  minutes and the last as months, with every overflow rolling forward.

Both readings build a zone-free ``timestamp_ntz`` and derive every calendar
part from it, so no value depends on the session time zone.  A text that does
not parse gives a null timestamp and ``0`` for every calendar part.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from plumage.schema import CALENDAR_PARTS

# month/day/year hour:minute with nothing before or after.
STRICT_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2}) ([0-9]{1,2}):([0-9]{1,2})\z"
# The same five fields read from the start; trailing text may follow unless it
# continues the last number.
COMPAT_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}|[0-9]{2}) ([0-9]{1,2}):([0-9]{1,2})(?![0-9])"

# Two-digit years fall in the hundred years starting here.
CENTURY_START = 1940

MILLIS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _year(text: Column, century_start: int) -> Column:
    """Full year from two- or four-digit year text."""
    y = text.cast("int")
    base = century_start - century_start % 100
    two_digit = base + y + F.when(base + y < century_start, F.lit(100)).otherwise(F.lit(0))
    return F.when(F.length(text) == 2, two_digit).otherwise(y)


def _fields(text: Column, pattern: str) -> list[Column]:
    """The five numeric fields of the matched prefix, or nulls."""
    matched = F.regexp_extract(text, pattern, 0)
    parts = F.split(F.when(matched != "", matched), "[/ :]")
    return [F.element_at(parts, i + 1) for i in range(5)]


def parse_timestamp_ntz(text: Column | str, compat: bool = False,
                        century_start: int = CENTURY_START) -> Column:
    """Zone-free timestamp of a date text, null when it does not parse."""
    text = _col(text)
    if not compat:
        m, d, y, h, mi = _fields(text, STRICT_PATTERN)
        return F.try_make_timestamp_ntz(_year(y, century_start), m.cast("int"), d.cast("int"),
                                        h.cast("int"), mi.cast("int"), F.lit(0))
    a, b, y, h, e = _fields(text, COMPAT_PATTERN)
    jan1 = F.to_date(F.try_make_timestamp_ntz(_year(y, century_start), F.lit(1), F.lit(1),
                                              F.lit(0), F.lit(0), F.lit(0)))
    minutes = h.cast("int") * 60 + a.cast("int")
    day = F.date_add(F.add_months(jan1, e.cast("int") - 1),
                     b.cast("int") - 1 + F.floor(minutes / 1440).cast("int"))
    rest = minutes % 1440
    return F.try_make_timestamp_ntz(F.year(day), F.month(day), F.dayofmonth(day),
                                    (rest / 60).cast("int"), rest % 60, F.lit(0))


def epoch_millis_ntz(ts: Column) -> Column:
    """Milliseconds since 1970-01-01 00:00 of a zone-free timestamp, read as UTC."""
    return (F.unix_date(F.to_date(ts)).cast("bigint") * MILLIS_PER_DAY
            + (F.hour(ts) * 60 + F.minute(ts)).cast("bigint") * 60_000
            + (F.second(ts)).cast("bigint") * 1000)


def parse_timestamp(text: Column | str, compat: bool = False,
                    century_start: int = CENTURY_START) -> Column:
    """UTC instant (``timestamp``) of a date text, null when it does not parse."""
    ts = parse_timestamp_ntz(text, compat, century_start)
    return F.when(ts.isNotNull(), F.timestamp_millis(epoch_millis_ntz(ts)))


def calendar_parts(ts: Column) -> dict[str, Column]:
    """The five calendar features of a zone-free timestamp; 0 where it is null."""
    return {
        "epoch": F.coalesce(epoch_millis_ntz(ts), F.lit(0).cast("bigint")),
        "hour_of_day": F.coalesce(F.hour(ts), F.lit(0)),
        "month_of_year": F.coalesce(F.month(ts) - 1, F.lit(0)),
        "day_of_week": F.coalesce(F.dayofweek(ts), F.lit(0)),
        "day_of_year": F.coalesce(F.dayofyear(ts), F.lit(0)),
    }


def calendar_columns(text: Column | str, prefix: str, compat: bool = False,
                     century_start: int = CENTURY_START) -> dict[str, Column]:
    """Five prefixed calendar columns of a date text column."""
    parts = calendar_parts(parse_timestamp_ntz(text, compat, century_start))
    return {prefix + name: parts[name] for name in CALENDAR_PARTS}


def epoch_millis(text: Column | str, compat: bool = False) -> Column:
    """Epoch milliseconds (UTC) of a date text, 0 when it does not parse."""
    return calendar_parts(parse_timestamp_ntz(text, compat))["epoch"]


def hour_of_day(text: Column | str, compat: bool = False) -> Column:
    """Hour 0-23 of a date text, 0 when it does not parse."""
    return calendar_parts(parse_timestamp_ntz(text, compat))["hour_of_day"]


def month_index(text: Column | str, compat: bool = False) -> Column:
    """Zero-based month 0-11 of a date text, 0 when it does not parse."""
    return calendar_parts(parse_timestamp_ntz(text, compat))["month_of_year"]


def day_of_week(text: Column | str, compat: bool = False) -> Column:
    """Day of week, Sunday 1 to Saturday 7, of a date text; 0 when it does not parse."""
    return calendar_parts(parse_timestamp_ntz(text, compat))["day_of_week"]


def day_of_year(text: Column | str, compat: bool = False) -> Column:
    """Day of year 1-366 of a date text, 0 when it does not parse."""
    return calendar_parts(parse_timestamp_ntz(text, compat))["day_of_year"]
