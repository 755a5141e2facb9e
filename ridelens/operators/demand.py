"""Trip counts by month and as hour-by-month matrices.

Counting is a two-phase hash aggregate: every task counts its own rows per key
before the (tiny) shuffle, so a hot key costs no more than any other. Pivots
are given their column values up front, which keeps plan building free of
jobs and fixes the column set even when a month has no trips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.calendar import HOUR_COL, MONTH_COL, MONTH_LABELS
from ridelens.functions.measures import pct_deviation


def count_rows(df: DataFrame) -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("count"))


def group_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows per key."""
    return df.groupBy(*keys).count()


def pivot_count(
    df: DataFrame, row_key: str, col_key: str, values: Sequence | None = None, row_alias: str | None = None
) -> DataFrame:
    """Rows per ``row_key``, one column per value of ``col_key``; empty cells are NULL."""
    rk = F.col(row_key).alias(row_alias) if row_alias else F.col(row_key)
    grouped = df.groupBy(rk)
    pivoted = grouped.pivot(col_key, list(values)) if values is not None else grouped.pivot(col_key)
    return pivoted.count()


def monthly_counts(enriched: DataFrame, month_col: str = MONTH_COL) -> DataFrame:
    """Trips per month label, ordered by the label as text."""
    return enriched.groupBy(month_col).count().orderBy(month_col)


def hour_month_matrix(
    enriched: DataFrame,
    labels: Sequence[str] = MONTH_LABELS,
    month_col: str = MONTH_COL,
    hour_col: str = HOUR_COL,
) -> DataFrame:
    """One row per start hour (ascending, column ``hora``), one count column per month label."""
    matrix = pivot_count(enriched, hour_col, month_col, labels, row_alias="hora")
    return matrix.select("hora", *labels).orderBy("hora")


def monthly_growth(this: DataFrame, past: DataFrame) -> DataFrame:
    """Trips per month label this year and the year before, and the growth in percent.

    The same is told for shared stations: those that trips left in that month
    of both years, which sets growth apart from stations added or closed. Both
    tables are enriched, with one row per trip.
    """
    tagged = this.select(MONTH_COL, "from_station_id", F.lit(1).alias("t"), F.lit(0).alias("p")).union(
        past.select(MONTH_COL, "from_station_id", F.lit(0), F.lit(1))
    )
    stations = tagged.groupBy(MONTH_COL, "from_station_id").agg(F.sum("t").alias("t"), F.sum("p").alias("p"))
    shared = F.col("from_station_id").isNotNull() & (F.col("t") > 0) & (F.col("p") > 0)
    total = lambda c, name: F.sum(c).alias(name)
    months = stations.groupBy(MONTH_COL).agg(
        total("p", "past_trips"),
        total("t", "trips"),
        total(F.when(shared, F.col("p")).otherwise(0), "shared_past_trips"),
        total(F.when(shared, F.col("t")).otherwise(0), "shared_trips"),
    )
    growth = lambda now, before: pct_deviation(F.col(now), F.col(before))
    return months.select(
        MONTH_COL, "past_trips", "trips", growth("trips", "past_trips").alias("growth_pct"),
        "shared_past_trips", "shared_trips", growth("shared_trips", "shared_past_trips").alias("shared_growth_pct"),
    )
