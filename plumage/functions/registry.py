"""The per-value cleaning functions as named SQL functions on a session.

``register_functions(spark)`` creates temporary SQL functions so that the
cleaning rules can be called by name from SQL text::

    SELECT fill_missing(user_timezone), hex_to_int(link_color),
           epoch_millis(created), hour_of_day(created), month_index(created),
           day_of_week(created), day_of_year(created)
    FROM profiles

They are SQL functions (``CREATE TEMPORARY FUNCTION ... RETURN expr``), which
Spark inlines into the plan: no Python runs per row.  The bodies state the
same rules as the column functions of ``plumage.functions``.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from plumage.functions.dates import CENTURY_START, COMPAT_PATTERN, STRICT_PATTERN
from plumage.functions.values import HEX_PATTERN


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _year_sql(y: str, century_start: int) -> str:
    base = century_start - century_start % 100
    return (f"CASE WHEN length({y}) = 2 THEN {base} + int({y}) + "
            f"CASE WHEN {base} + int({y}) < {century_start} THEN 100 ELSE 0 END "
            f"ELSE int({y}) END")


def _timestamp_sql(compat: bool, century_start: int) -> str:
    """SQL body of the zone-free parse of argument ``s``."""
    pattern = _sql_string(COMPAT_PATTERN if compat else STRICT_PATTERN)
    parts = f"split(nullif(regexp_extract(s, {pattern}, 0), ''), '[/ :]')"
    f = [f"element_at({parts}, {i})" for i in range(1, 6)]
    year = _year_sql(f[2], century_start)
    if not compat:
        return (f"try_make_timestamp_ntz({year}, int({f[0]}), int({f[1]}), "
                f"int({f[3]}), int({f[4]}), 0)")
    minutes = f"(int({f[3]}) * 60 + int({f[0]}))"
    day = (f"date_add(add_months(to_date(try_make_timestamp_ntz({year}, 1, 1, 0, 0, 0)), "
           f"int({f[4]}) - 1), int({f[1]}) - 1 + int(floor({minutes} / 1440)))")
    rest = f"({minutes} % 1440)"
    return (f"try_make_timestamp_ntz(year({day}), month({day}), dayofmonth({day}), "
            f"int({rest} / 60), {rest} % 60, 0)")


def function_bodies(prefix: str = "", compat: bool = False,
                    century_start: int = CENTURY_START) -> dict[str, tuple[str, str, str]]:
    """Name -> (argument list, return type, SQL body) of each registered function."""
    ts = f"{prefix}parse_date"
    hex_pattern = _sql_string(HEX_PATTERN)
    digits = "regexp_replace(s, '^[+-]?0*', '')"
    magnitude = f"bigint(conv(CASE WHEN {digits} = '' THEN '0' ELSE {digits} END, 16, 10))"
    return {
        ts: ("s STRING", "TIMESTAMP_NTZ", _timestamp_sql(compat, century_start)),
        f"{prefix}fill_missing": ("s STRING", "STRING", "coalesce(nullif(s, ''), 'Empty')"),
        f"{prefix}hex_to_int": (
            "s STRING", "INT",
            f"coalesce(CASE WHEN s RLIKE {hex_pattern} AND length({digits}) <= 8 THEN "
            f"try_cast(CASE WHEN startswith(s, '-') THEN -{magnitude} ELSE {magnitude} END AS INT) "
            f"END, 0)"),
        f"{prefix}epoch_millis": (
            "s STRING", "BIGINT",
            f"coalesce(bigint(unix_date(to_date({ts}(s)))) * 86400000 + "
            f"bigint(hour({ts}(s)) * 60 + minute({ts}(s))) * 60000, 0)"),
        f"{prefix}hour_of_day": ("s STRING", "INT", f"coalesce(hour({ts}(s)), 0)"),
        f"{prefix}month_index": ("s STRING", "INT", f"coalesce(month({ts}(s)) - 1, 0)"),
        f"{prefix}day_of_week": ("s STRING", "INT", f"coalesce(dayofweek({ts}(s)), 0)"),
        f"{prefix}day_of_year": ("s STRING", "INT", f"coalesce(dayofyear({ts}(s)), 0)"),
    }


def register_functions(spark: SparkSession, prefix: str = "", compat: bool = False,
                       century_start: int = CENTURY_START) -> list[str]:
    """Create the cleaning functions as temporary SQL functions; return their names."""
    names = []
    for name, (args, returns, body) in function_bodies(prefix, compat, century_start).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({args}) "
                  f"RETURNS {returns} RETURN {body}")
        names.append(name)
    return names
