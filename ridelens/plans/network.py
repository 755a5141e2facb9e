"""Jobs over the network of stations linked by trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import network
from ridelens.plans.quality import clean_trip_rows
from ridelens.session import checkpoint_dir


def station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    checkpoint_dir(spark)
    return network.pagerank(network.trip_edges(clean_trip_rows(spark, data_dir, ["from_station_id", "to_station_id"])))


def station_components(spark: SparkSession, data_dir: str, min_trips: int = 50) -> DataFrame:
    checkpoint_dir(spark)
    return network.connected_components(network.strong_links(clean_trip_rows(spark, data_dir, ["from_station_id", "to_station_id"]), min_trips))
