"""Readers for the ride tables and for extracts delivered as CSV files."""

from ridelens.sources.csv_extracts import csv_scan, read_csv_extracts
from ridelens.sources.tables import (
    RAW_RIDES_SCHEMA,
    RIDE_COLUMNS,
    RIDE_CORRECTIONS_SCHEMA,
    STATION_UPDATES_SCHEMA,
    STATIONS_SCHEMA,
    read_corrections,
    read_rides,
    read_station_updates,
    read_stations,
    read_table,
    table_path,
)

__all__ = [
    "RAW_RIDES_SCHEMA",
    "RIDE_COLUMNS",
    "RIDE_CORRECTIONS_SCHEMA",
    "STATIONS_SCHEMA",
    "STATION_UPDATES_SCHEMA",
    "csv_scan",
    "read_corrections",
    "read_csv_extracts",
    "read_rides",
    "read_station_updates",
    "read_stations",
    "read_table",
    "table_path",
]
