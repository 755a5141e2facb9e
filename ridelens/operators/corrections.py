"""Applying later updates and deletions of trips to the clean trip table.

Corrections are folded per trip into one row (any delete, the last non-NULL
value of each corrected field by corrected_at then correction_id, the latest
corrected_at) with a map-side combining aggregate. That folded table is then
joined to the trips with a measured join: broadcast while it is small,
a shuffle join with skew splitting beyond that. Because the fold is made of
maxima, applying corrections in batches, in any order, or twice gives the
same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.times import MDY_PATTERN, parse_time
from ridelens.operators.joins import DEFAULT_BROADCAST_LIMIT_ROWS, attach

CORRECTED_FIELDS = ("trip_duration_seconds", "trip_stop_time", "to_station_id")


def distinct_corrections(corrections: DataFrame) -> DataFrame:
    """Corrections with re-delivered copies (same correction_id) counted once."""
    return corrections.dropDuplicates(["correction_id"])


def fold_corrections(corrections: DataFrame, pattern: str = MDY_PATTERN, dedupe: bool = True) -> DataFrame:
    """One row per corrected trip: delete flag, last given value of each field, last correction time.

    Made of maxima only, so copies and arrival order do not matter; on a
    stream ``dedupe`` can be off, which keeps no state per correction id.
    """
    rows = distinct_corrections(corrections) if dedupe else corrections
    c = rows.withColumn("trip_stop_time", parse_time("trip_stop_time", pattern))
    order = F.struct(F.col("corrected_at"), F.col("correction_id"))

    def last_given(field: str) -> F.Column:
        return F.max_by(F.col(field), F.when(F.col(field).isNotNull(), order)).alias(f"c_{field}")

    return c.groupBy("trip_id").agg(
        F.max(F.col("action") == F.lit("delete")).alias("deleted"),
        *[last_given(f) for f in CORRECTED_FIELDS],
        F.max("corrected_at").alias("last_corrected_at"),
    )


def apply_corrections(
    clean: DataFrame,
    corrections: DataFrame,
    pattern: str = MDY_PATTERN,
    broadcast_limit_rows: int = DEFAULT_BROADCAST_LIMIT_ROWS,
) -> DataFrame:
    """Clean trips with corrections applied; deleted trips removed; ``last_corrected_at`` appended."""
    return apply_folded(clean, fold_corrections(corrections, pattern), broadcast_limit_rows)


def apply_folded(
    clean: DataFrame,
    folded: DataFrame,
    broadcast_limit_rows: int = DEFAULT_BROADCAST_LIMIT_ROWS,
    keep_deleted: bool = False,
    only_corrected: bool = False,
) -> DataFrame:
    """Clean trips with already folded corrections applied.

    Deleted trips are removed, or kept with a ``deleted`` column that says so.
    With ``only_corrected``, trips without a correction are left out.
    """
    how = "inner" if only_corrected else "left"
    joined = attach(clean, folded, ["trip_id"], how=how, broadcast_limit_rows=broadcast_limit_rows)
    out = [
        F.coalesce(F.col(f"c_{c}"), F.col(c)).alias(c) if c in CORRECTED_FIELDS else F.col(c)
        for c in clean.columns
    ]
    deleted = F.coalesce(F.col("deleted"), F.lit(False))
    if keep_deleted:
        return joined.select(*out, "last_corrected_at", deleted.alias("deleted"))
    return joined.where(~deleted).select(*out, "last_corrected_at")


def unknown_trip_corrections(trips: DataFrame, corrections: DataFrame) -> DataFrame:
    """Corrections naming trips that are not among ``trips`` (any table with a trip_id)."""
    return distinct_corrections(corrections).join(trips.select("trip_id"), "trip_id", "left_anti")
