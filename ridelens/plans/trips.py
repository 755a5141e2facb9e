"""Jobs over the clean trip table: demand by day, hour, weekday, station and route."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import activity
from ridelens.plans.quality import clean_trip_rows
from ridelens.sources.tables import read_stations

# Columns of the clean trips each job reads.
START, STOP = "trip_start_time", "trip_stop_time"
FROM, TO = "from_station_id", "to_station_id"
DURATION, USER = "trip_duration_seconds", "user_type"


def daily_trip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.daily_trip_counts(clean_trip_rows(spark, data_dir, [START, USER]))


def weekday_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.weekday_hour_matrix(clean_trip_rows(spark, data_dir, [START]))


def user_type_month_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.user_type_month_matrix(clean_trip_rows(spark, data_dir, [START, USER]))


def station_daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.station_daily_flow(clean_trip_rows(spark, data_dir, [FROM, START, TO, STOP]))


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.route_counts(clean_trip_rows(spark, data_dir, [FROM, TO, DURATION]))


def top_routes_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.top_routes_per_month(clean_trip_rows(spark, data_dir, [FROM, TO, START]))


def peak_hour_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.peak_hour_per_station(clean_trip_rows(spark, data_dir, [FROM, START]))


def station_monthly_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.station_monthly_rank(clean_trip_rows(spark, data_dir, [FROM, START]))


def duration_summary_by_user_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.duration_summary_by_user_type(clean_trip_rows(spark, data_dir, [USER, DURATION]))


def duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.duration_histogram(clean_trip_rows(spark, data_dir, [DURATION]))


def round_trip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.round_trip_share(clean_trip_rows(spark, data_dir, [FROM, TO]))


def month_hour_user_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.month_hour_user_cube(clean_trip_rows(spark, data_dir, [START, USER]))


def station_rolling_7day(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.station_rolling_7day(clean_trip_rows(spark, data_dir, [FROM, START]))


def station_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.station_month_over_month(clean_trip_rows(spark, data_dir, [FROM, START]))


def cumulative_daily_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.cumulative_daily_trips(clean_trip_rows(spark, data_dir, [START]))


def station_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.station_hourly_series(clean_trip_rows(spark, data_dir, [FROM, START]), read_stations(spark, data_dir))


def trips_in_progress_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.trips_in_progress_hourly(clean_trip_rows(spark, data_dir, [START, STOP]))


def trip_distance_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.trip_distance_speed(clean_trip_rows(spark, data_dir, [FROM, TO, DURATION]), read_stations(spark, data_dir))


def district_month_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.district_month_counts(clean_trip_rows(spark, data_dir, [FROM, START]), read_stations(spark, data_dir))


def station_dock_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return activity.station_dock_usage(clean_trip_rows(spark, data_dir, [FROM, START]), read_stations(spark, data_dir))
