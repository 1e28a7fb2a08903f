"""Column -> Column functions that clean single values."""

from plumage.functions.dates import (
    calendar_columns, calendar_parts, day_of_week, day_of_year, epoch_millis, hour_of_day,
    month_index, parse_timestamp, parse_timestamp_ntz,
)
from plumage.functions.registry import register_functions
from plumage.functions.values import fill_missing, hex_to_int, to_double, whole_integer

__all__ = [
    "calendar_columns", "calendar_parts", "day_of_week", "day_of_year", "epoch_millis",
    "fill_missing", "hex_to_int", "hour_of_day", "month_index", "parse_timestamp",
    "parse_timestamp_ntz", "register_functions", "to_double", "whole_integer",
]
