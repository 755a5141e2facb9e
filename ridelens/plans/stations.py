"""Jobs over the station tables and the station ids and names trips carry."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ridelens.operators import stations as station_ops
from ridelens.plans.quality import clean_trip_rows, raw_rides
from ridelens.session import commit_run, is_missing_table, latest_run, start_run, use_utc, work_dir
from ridelens.sources.tables import read_station_updates, read_stations


def write_station_dimension(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Upsert the year's changes into the station dimension at ``output_dir``.

    Each run keeps all changes it knows: those of the run before and the ones
    delivered now. A delivery of only new changes therefore loses none, and
    applying changes again gives identical rows.
    """
    use_utc(spark)
    changes = read_station_updates(spark, data_dir)
    try:
        changes = changes.unionByName(spark.read.parquet(f"{latest_run(spark, output_dir)}/changes"))
    except AnalysisException as error:
        if not is_missing_table(error):
            raise
    out = start_run(output_dir)
    station_ops.distinct_updates(changes).write.parquet(f"{out}/changes")
    dim = station_ops.current_dimension(read_stations(spark, data_dir), spark.read.parquet(f"{out}/changes"))
    dim.write.parquet(f"{out}/stations")
    commit_run(spark, output_dir, out)
    return spark.read.parquet(f"{out}/stations")


def current_station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_station_dimension(spark, data_dir, work_dir(spark, "current_station_dimension"))


def station_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return station_ops.history(read_stations(spark, data_dir), read_station_updates(spark, data_dir))


def write_station_history(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    out = start_run(output_dir)
    station_versions(spark, data_dir).write.parquet(f"{out}/station_history")
    commit_run(spark, output_dir, out)
    return spark.read.parquet(f"{out}/station_history")


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_station_history(spark, data_dir, work_dir(spark, "station_history"))


def trips_with_station_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = ["from_station_id", "to_station_id", "trip_start_time", "trip_stop_time"]
    return station_ops.trips_with_names_as_of(clean_trip_rows(spark, data_dir, cols), station_versions(spark, data_dir))


def station_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_ops.name_variants(raw_rides(spark, data_dir))


def orphan_station_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_ops.orphan_stations(
        raw_rides(spark, data_dir), read_stations(spark, data_dir), read_station_updates(spark, data_dir)
    )


def write_recovered_trips(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write the clean trips with station ids recovered from names as a new run; return them."""
    out = start_run(output_dir)
    station_ops.recover_ids(clean_trip_rows(spark, data_dir), station_versions(spark, data_dir)).write.parquet(f"{out}/trips")
    commit_run(spark, output_dir, out)
    return spark.read.parquet(f"{out}/trips")


def recover_station_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    trips = write_recovered_trips(spark, data_dir, work_dir(spark, "recover_station_ids"))
    return trips.select("trip_id", "from_station_id", "to_station_id", "from_recovered", "to_recovered")
