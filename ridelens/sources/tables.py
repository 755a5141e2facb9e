"""Schemas of the ride tables and readers for them.

Tables live as Parquet folders or files named after the table under one data
folder. Reading selects the declared columns, so Parquet column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RIDES = "rides"
RIDE_CORRECTIONS = "ride_corrections"
STATIONS = "stations"
STATION_UPDATES = "station_updates"
PAST_RIDES = "past_rides"
DOCK_COUNTS = "dock_counts"

# Raw trip rows as delivered by the operator: times are still text.
RAW_RIDES_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("trip_duration_seconds", T.IntegerType()),
        T.StructField("from_station_id", T.IntegerType()),
        T.StructField("trip_start_time", T.StringType()),
        T.StructField("from_station_name", T.StringType()),
        T.StructField("trip_stop_time", T.StringType()),
        T.StructField("to_station_id", T.IntegerType()),
        T.StructField("to_station_name", T.StringType()),
        T.StructField("user_type", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
RIDE_COLUMNS = tuple(f.name for f in RAW_RIDES_SCHEMA.fields)

RIDE_CORRECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("correction_id", T.LongType()),
        T.StructField("trip_id", T.LongType()),
        T.StructField("action", T.StringType()),
        T.StructField("trip_duration_seconds", T.IntegerType()),
        T.StructField("trip_stop_time", T.StringType()),
        T.StructField("to_station_id", T.IntegerType()),
        T.StructField("reason", T.StringType()),
        T.StructField("corrected_at", T.TimestampType()),
    ]
)

STATIONS_SCHEMA = T.StructType(
    [
        T.StructField("station_id", T.IntegerType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("district", T.StringType()),
        T.StructField("opened_on", T.DateType()),
    ]
)

STATION_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("station_id", T.IntegerType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("capacity", T.IntegerType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("effective_at", T.TimestampType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

DOCK_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("count_id", T.LongType()),
        T.StructField("station_id", T.IntegerType()),
        T.StructField("count_date", T.DateType()),
        T.StructField("bikes", T.IntegerType()),
    ]
)

SCHEMAS = {
    RIDES: RAW_RIDES_SCHEMA,
    PAST_RIDES: RAW_RIDES_SCHEMA,
    DOCK_COUNTS: DOCK_COUNTS_SCHEMA,
    RIDE_CORRECTIONS: RIDE_CORRECTIONS_SCHEMA,
    STATIONS: STATIONS_SCHEMA,
    STATION_UPDATES: STATION_UPDATES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of the data folder with its declared schema.

    A declared schema spares the footer-reading pass that schema inference
    would run over every file before planning.
    """
    schema = SCHEMAS.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RIDES)


def read_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RIDE_CORRECTIONS)


def read_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STATIONS)


def read_station_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, STATION_UPDATES)
