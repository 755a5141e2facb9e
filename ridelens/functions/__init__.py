"""Column functions: time parsing, calendar fields, measures and name folding."""

from ridelens.functions.calendar import (
    HOUR_COL,
    MONTH_COL,
    MONTH_LABELS,
    WEEKDAY_NAMES,
    days_in_month,
    hour_of_day,
    iso_weekday,
    month_label,
    month_number,
)
from ridelens.functions.measures import EARTH_RADIUS_KM, haversine_km, pct_deviation, speed_kmh
from ridelens.functions.times import (
    ISO_PATTERN,
    MDY_PATTERN,
    PADDED_PATTERN,
    epoch_to_timestamp,
    format_time,
    matched_format,
    parse_any_time,
    parse_epoch_seconds,
    parse_time,
)

__all__ = [
    "EARTH_RADIUS_KM",
    "HOUR_COL",
    "ISO_PATTERN",
    "MDY_PATTERN",
    "MONTH_COL",
    "MONTH_LABELS",
    "PADDED_PATTERN",
    "WEEKDAY_NAMES",
    "days_in_month",
    "epoch_to_timestamp",
    "format_time",
    "haversine_km",
    "hour_of_day",
    "iso_weekday",
    "matched_format",
    "month_label",
    "month_number",
    "parse_any_time",
    "parse_epoch_seconds",
    "parse_time",
    "pct_deviation",
    "speed_kmh",
]
