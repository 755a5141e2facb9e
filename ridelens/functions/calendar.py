"""Calendar columns derived from a trip's start time.

The yearly ridership analyses label months with three-letter Spanish names
and group by hour of day. Month and hour are taken in the session time zone
(UTC for every job), and the year is not part of either.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month labels for months 1 to 12, January first.
MONTH_LABELS = ("Ene", "Feb", "Mar", "Abr", "May", "Jun", "Jul", "Ago", "Sep", "Oct", "Nov", "Dic")

# Column names the enriched trip table uses for the month label and start hour.
MONTH_COL = "Mes"
HOUR_COL = "Hora"
YEAR_COL = "Anio"

# ISO weekday column names, Monday first, for weekday matrices.
WEEKDAY_NAMES = ("mon", "tue", "wed", "thu", "fri", "sat", "sun")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_number(ts: Column | str) -> Column:
    """Month of year, 1 to 12."""
    return F.month(_col(ts))


def hour_of_day(ts: Column | str) -> Column:
    """Hour of day, 0 to 23."""
    return F.hour(_col(ts))


def month_label(month: Column | str, labels: Sequence[str] = MONTH_LABELS) -> Column:
    """Label of a month number; anything outside 1..len(labels) is NULL."""
    m = _col(month)
    expr = None
    for i, label in enumerate(labels, start=1):
        expr = F.when(m == i, F.lit(label)) if expr is None else expr.when(m == i, F.lit(label))
    return expr


def iso_weekday(ts: Column | str) -> Column:
    """ISO day of week, 1 for Monday to 7 for Sunday."""
    return (F.dayofweek(_col(ts)) + 5) % 7 + 1


def days_in_month(ts: Column | str) -> Column:
    """Number of days in the month of ``ts``."""
    return F.dayofmonth(F.last_day(_col(ts)))
