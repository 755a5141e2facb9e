"""Parsing trip time text into timestamps.

Ride extracts carry times as text. The usual form is month/day/year with
one- or two-digit month, day and hour; some extracts pad every field with
zeros, and a few rows arrive in ISO form. Parsing is strict: the whole text
must match the pattern, so surrounding spaces, 'n/a', empty text and
impossible dates all give NULL instead of failing the job (``try_`` functions
keep ANSI mode on and turn bad text into NULL). The wall time is read in the
session time zone, which the jobs pin to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time text patterns, in Spark datetime pattern syntax.
MDY_PATTERN = "M/d/yyyy H:mm"  # month, day, hour one or two digits: 1/5/2018 7:13
PADDED_PATTERN = "MM/dd/yyyy HH:mm"  # every field two digits: 01/05/2018 07:13
ISO_PATTERN = "yyyy-MM-dd HH:mm:ss"  # 2018-07-01 08:56:00

# The digits each pattern calls for; Spark's parser alone would also take 001/3/2018 or a signed year.
TEXT_SHAPES = {
    MDY_PATTERN: r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}\z",
    PADDED_PATTERN: r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\z",
    ISO_PATTERN: r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z",
}

# Labels parse_any_time reports for the form that matched.
FORMAT_MDY = "mdy"
FORMAT_ISO = "iso"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_time(c: Column | str, pattern: str = MDY_PATTERN) -> Column:
    """Text to timestamp with one pattern; text that does not match is NULL."""
    text = _col(c)
    if pattern in TEXT_SHAPES:
        text = F.when(text.rlike(TEXT_SHAPES[pattern]), text)
    return F.try_to_timestamp(text, F.lit(pattern))


def parse_epoch_seconds(c: Column | str, pattern: str = PADDED_PATTERN) -> Column:
    """Seconds since 1970-01-01 00:00 UTC of the text read with ``pattern``; NULL if it does not match."""
    return F.unix_seconds(parse_time(c, pattern))


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds back to a timestamp, NULL stays NULL."""
    return F.timestamp_seconds(_col(seconds))


def parse_any_time(c: Column | str) -> Column:
    """Read the month/day/year form first, then the ISO form."""
    return F.coalesce(parse_time(c, MDY_PATTERN), parse_time(c, ISO_PATTERN))


def matched_format(c: Column | str) -> Column:
    """Which form parse_any_time used: 'mdy', 'iso', or NULL when neither matched."""
    return (
        F.when(parse_time(c, MDY_PATTERN).isNotNull(), F.lit(FORMAT_MDY))
        .when(parse_time(c, ISO_PATTERN).isNotNull(), F.lit(FORMAT_ISO))
    )


def format_time(c: Column | str, pattern: str = MDY_PATTERN) -> Column:
    """Timestamp to text in ``pattern``, the inverse of parse_time."""
    return F.date_format(_col(c), pattern)
