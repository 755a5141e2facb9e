"""Stacking extracts and typing their time columns."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.times import MDY_PATTERN, parse_time

TIME_COLUMNS = ("trip_start_time", "trip_stop_time")


def union_all(*dfs: DataFrame) -> DataFrame:
    """Stack tables by column position, keeping repeated rows."""
    if not dfs:
        raise ValueError("union_all needs at least one table")
    return functools.reduce(DataFrame.union, dfs)


def parse_time_columns(
    df: DataFrame, cols: Sequence[str] = TIME_COLUMNS, pattern: str = MDY_PATTERN
) -> DataFrame:
    """Replace each time text column by its parsed timestamp, in place; bad text becomes NULL."""
    return df.withColumns({c: parse_time(c, pattern) for c in cols})


def load_ride_extracts(raw: DataFrame, pattern: str = MDY_PATTERN) -> DataFrame:
    """Typed trip rows: every raw row kept, both trip times parsed in place."""
    return parse_time_columns(raw, TIME_COLUMNS, pattern)


def filter_not_null(df: DataFrame, col: str) -> DataFrame:
    return df.where(F.col(col).isNotNull())
