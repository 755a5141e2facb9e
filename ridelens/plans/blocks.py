"""Each building block of the yearly job as a job of its own over the ride table.

These are the single steps the pipelines are composed of (stacking, typing,
filtering, calendar fields, counts, pivots, peer aggregates, sorting, limits),
each run on the whole table so it can be checked and timed in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions import calendar as cal
from ridelens.functions.measures import pct_deviation
from ridelens.functions.times import MDY_PATTERN, parse_time
from ridelens.operators import demand
from ridelens.operators import ingest as ingest_ops
from ridelens.operators import peers as peer_ops
from ridelens.operators.cleaning import file_quarter
from ridelens.plans.quality import raw_rides
from ridelens.plans.yearly import enriched_trips, typed_trips
from ridelens.session import work_dir

# The trip the yearly checks look up, written as a SQL predicate string.
LOOKUP_PREDICATE = "trip_id = '2970611'"


def cache_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched trips, cached so several analyses share one scan (lazy until first used)."""
    return enriched_trips(spark, data_dir).cache()


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time columns replaced in place by their parsed value, and the duration in minutes appended."""
    return raw_rides(spark, data_dir).withColumns(
        {
            "trip_start_time": parse_time("trip_start_time"),
            "trip_stop_time": parse_time("trip_stop_time"),
            "duration_minutes": F.col("trip_duration_seconds") / F.lit(60.0),
        }
    )


def select_ordered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named columns of the enriched trips in a chosen order."""
    return enriched_trips(spark, data_dir).select("trip_id", "Mes", "Hora", "trip_start_time")


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trips whose start time parsed."""
    return ingest_ops.filter_not_null(typed_trips(spark, data_dir), "trip_start_time")


def filter_expr(spark: SparkSession, data_dir: str, predicate: str = LOOKUP_PREDICATE) -> DataFrame:
    """Typed trips matching a SQL predicate string."""
    return typed_trips(spark, data_dir).where(predicate)


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The extracts of each quarter as tables of their own, stacked by position, repeats kept.

    Each quarter's rows are written as they are scanned, without sorting them by quarter.
    """
    raw, path = raw_rides(spark, data_dir), work_dir(spark, "union_all")
    quarter = F.coalesce(file_quarter("source_file"), F.lit(0))
    quarters = sorted(r[0] for r in raw.select(quarter).distinct().collect())
    for q in quarters:
        raw.where(quarter == q).write.parquet(f"{path}/quarter={q}")
    parts = [spark.read.schema(raw.schema).parquet(f"{path}/quarter={q}") for q in quarters]
    return ingest_ops.union_all(*parts) if parts else raw


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and stop text parsed as M/d/yyyy H:mm."""
    raw = raw_rides(spark, data_dir)
    return raw.select(
        "trip_id",
        parse_time("trip_start_time", MDY_PATTERN).alias("start_ts"),
        parse_time("trip_stop_time", MDY_PATTERN).alias("stop_ts"),
    )


def extract_month(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = typed_trips(spark, data_dir)
    return typed.select("trip_id", cal.month_number("trip_start_time").alias("month"))


def month_label(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = typed_trips(spark, data_dir)
    return typed.select("trip_id", cal.month_label(cal.month_number("trip_start_time")).alias("Mes"))


def extract_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = typed_trips(spark, data_dir)
    return typed.select("trip_id", cal.hour_of_day("trip_start_time").alias("Hora"))


def pct_deviation_from_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each trip's percentage deviation from its peers' mean duration."""
    stats = peer_ops.peer_duration_stats(enriched_trips(spark, data_dir))
    return stats.select(
        "trip_id",
        "trip_duration_seconds",
        "dur_media",
        pct_deviation("trip_duration_seconds", "dur_media").alias("diff_dur_porc"),
    )


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of delivered ride rows."""
    return demand.count_rows(raw_rides(spark, data_dir))


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips per origin station."""
    return demand.group_count(enriched_trips(spark, data_dir), ["from_station_id"])


def pivot_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips per month label (rows) and extract quarter (columns q1, q2, ... found in the data)."""
    enriched = enriched_trips(spark, data_dir).withColumn(
        "extract_quarter", F.concat(F.lit("q"), file_quarter("source_file").cast("string"))
    )
    return demand.pivot_count(enriched, "Mes", "extract_quarter")


def _peer_column(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    enriched = enriched_trips(spark, data_dir)
    stats = peer_ops.peer_duration_stats(enriched)
    return stats.select(*enriched.columns, column)


def window_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enriched trip with its peers' mean duration."""
    return _peer_column(spark, data_dir, "dur_media")


def window_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enriched trip with its peers' shortest duration."""
    return _peer_column(spark, data_dir, "dur_min")


def window_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every enriched trip with its peers' longest duration."""
    return _peer_column(spark, data_dir, "dur_max")


def sort_asc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched trips sorted by month label (as text), hour and trip id; a range-partitioned global sort."""
    return enriched_trips(spark, data_dir).select("trip_id", "Mes", "Hora").orderBy("Mes", "Hora", "trip_id")


def first_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first trip of the year: earliest start, then lowest trip id, then latest delivery."""
    rows = filter_not_null(spark, data_dir)
    ordered = rows.orderBy(
        F.col("trip_start_time"), F.col("trip_id"), F.col("received_at").desc(), F.col("source_file").desc()
    )
    return ordered.limit(1)
