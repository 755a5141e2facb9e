"""Jobs that help to keep bikes where riders need them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import balance as balance_ops
from ridelens.plans.quality import clean_trip_rows
from ridelens.plans.stations import station_versions
from ridelens.sources.tables import DOCK_COUNTS, read_table

_MOVEMENT_COLUMNS = ("from_station_id", "trip_start_time", "to_station_id", "trip_stop_time")


def station_rebalancing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_trip_rows(spark, data_dir, _MOVEMENT_COLUMNS)
    return balance_ops.rebalancing_report(clean, station_versions(spark, data_dir), read_table(spark, data_dir, DOCK_COUNTS))


def truck_move_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return balance_ops.truck_moves(clean_trip_rows(spark, data_dir, _MOVEMENT_COLUMNS), read_table(spark, data_dir, DOCK_COUNTS))


def station_silent_periods(spark: SparkSession, data_dir: str, threshold: float = 7.0) -> DataFrame:
    return balance_ops.silent_periods(clean_trip_rows(spark, data_dir, _MOVEMENT_COLUMNS), threshold)
