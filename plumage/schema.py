"""Column names and defaults shared by the whole package."""

from __future__ import annotations

# The 26 columns of a profile export, in the order of the export header.
EXPORT_COLUMNS = (
    "unit_id", "review_state", "reviews", "reviewed_at", "gender", "gender_confidence",
    "has_profile", "has_profile_confidence", "created", "description", "fav_number",
    "gender_gold", "link_color", "handle", "has_profile_gold", "profile_image",
    "retweet_count", "sidebar_color", "text", "post_coord", "tweet_count",
    "tweet_created", "post_id", "post_location", "user_timezone", "is_golden",
)

# Fields a line must reach to count as a whole export record.
RECORD_WIDTH = len(EXPORT_COLUMNS)

KEY = "unit_id"
LABEL = "gender"

# The ten export columns the classification job uses.
USED_COLUMNS = (
    "gender", "fav_number", "link_color", "sidebar_color", "text", "tweet_count",
    "created", "tweet_created", "user_timezone", "description",
)

# Accepted label values, compared exactly.
CLASSES = ("male", "female", "brand")

NUMERIC_COLUMNS = ("fav_number", "tweet_count")
COLOR_COLUMNS = ("link_color", "sidebar_color")
TEXT_COLUMNS = ("text", "description")
CATEGORY_COLUMN = "user_timezone"

# Date column -> prefix of its five calendar features.
DATE_PREFIXES = (("created", "account_created_"), ("tweet_created", "tweet_created_"))

# Calendar parts in the column order of the cleaned table.
CALENDAR_PARTS = ("epoch", "hour_of_day", "month_of_year", "day_of_week", "day_of_year")

CALENDAR_COLUMNS = tuple(p + part for _, p in DATE_PREFIXES for part in CALENDAR_PARTS)

CLEAN_COLUMNS = (KEY,) + USED_COLUMNS + CALENDAR_COLUMNS

# Level that stands for a missing category.
MISSING_LEVEL = "Empty"

# Marker that replaces a line break inside a repaired record.
LINE_BREAK_MARKER = "<br>"
