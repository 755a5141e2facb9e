"""Adding the month label and start hour every yearly analysis groups by."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.calendar import (
    HOUR_COL,
    MONTH_COL,
    MONTH_LABELS,
    hour_of_day,
    month_label,
    month_number,
)


def enrich_calendar(
    typed: DataFrame,
    ts_col: str = "trip_start_time",
    labels: Sequence[str] = MONTH_LABELS,
    month_col: str = MONTH_COL,
    hour_col: str = HOUR_COL,
) -> DataFrame:
    """Drop rows without a start time and append the month label and the start hour.

    Repeated rows are kept. The year is not part of the label, so a trip in
    January of any year is labelled 'Ene'.
    """
    ts = F.col(ts_col)
    return typed.where(ts.isNotNull()).withColumns(
        {month_col: month_label(month_number(ts), labels), hour_col: hour_of_day(ts)}
    )
