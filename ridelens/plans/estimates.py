"""Jobs that estimate or sample over the clean trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import sketches
from ridelens.plans.quality import clean_trip_rows


def approx_distinct_routes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["from_station_id", "to_station_id", "trip_start_time"]
    return sketches.approx_distinct_routes_per_month(clean_trip_rows(spark, data_dir, cols))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["from_station_id", "trip_duration_seconds"]
    return sketches.approx_duration_quantiles(clean_trip_rows(spark, data_dir, cols))


def approx_heavy_routes(spark: SparkSession, data_dir: str, phi: float = 0.005) -> DataFrame:
    cols = ["from_station_id", "to_station_id"]
    return sketches.heavy_routes(clean_trip_rows(spark, data_dir, cols), phi)


def stratified_month_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each clean trip kept independently with probability ``fraction``: every month gets the same rate."""
    return sketches.bernoulli_sample(clean_trip_rows(spark, data_dir), fraction, seed)
