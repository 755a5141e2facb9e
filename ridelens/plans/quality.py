"""Jobs that type, check, deduplicate and report on the delivered ride rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.functions import times
from ridelens.operators import cleaning
from ridelens.operators import ingest as ingest_ops
from ridelens.session import commit_run, start_run, use_utc, work_dir
from ridelens.sources.tables import RIDES, read_rides, read_table


def raw_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_rides(spark, data_dir)


def clean_trip_rows(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None, table: str = RIDES
) -> DataFrame:
    """The clean trip table as a lazy plan (not written).

    With ``columns``, only those (plus trip_id and the delivery order columns)
    are read and carried through the deduplication: an analysis of three
    columns then neither reads nor sorts the long name columns. Which row
    wins is decided by received_at and source_file either way.
    """
    use_utc(spark)
    typed = ingest_ops.load_ride_extracts(read_table(spark, data_dir, table))
    if columns is not None:
        keep = {"trip_id", "received_at", "source_file", *columns}
        typed = typed.select(*[c for c in typed.columns if c in keep])
    return cleaning.clean_trips(typed)


def build_clean_trips(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write ``trips`` (one row per trip, latest delivery) and ``quarantine`` (rows
    without a parsable start) as a new run under ``output_dir``; return the written trips."""
    raw = raw_rides(spark, data_dir)
    _, bad = cleaning.split_parsable(ingest_ops.load_ride_extracts(raw))
    out = start_run(output_dir)
    bad.write.parquet(f"{out}/quarantine")
    cleaning.clean_delivered_trips(raw).write.parquet(f"{out}/trips")
    commit_run(spark, output_dir, out)
    return spark.read.parquet(f"{out}/trips")


def clean_trip_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_clean_trips(spark, data_dir, work_dir(spark, "clean_trip_table"))


def write_validation(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write the failing raw rows with their reasons to ``quarantine``; return them."""
    out = start_run(output_dir)
    cleaning.validate_records(raw_rides(spark, data_dir)).write.parquet(f"{out}/quarantine")
    commit_run(spark, output_dir, out)
    return spark.read.parquet(f"{out}/quarantine")


def validate_ride_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_validation(spark, data_dir, work_dir(spark, "validate_ride_records"))


def parse_times_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-padded start text to epoch seconds and back to a timestamp."""
    raw = raw_rides(spark, data_dir)
    epoch = times.parse_epoch_seconds("trip_start_time", times.PADDED_PATTERN)
    return raw.select(
        "trip_id", F.col("trip_start_time").alias("start_text"), epoch.alias("start_epoch")
    ).withColumn("start_ts", times.epoch_to_timestamp("start_epoch"))


def parse_times_iso(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_rides(spark, data_dir)
    return raw.select(
        "trip_id",
        times.parse_time("trip_start_time", times.ISO_PATTERN).alias("start_ts"),
        times.parse_time("trip_stop_time", times.ISO_PATTERN).alias("stop_ts"),
    )


def parse_times_any_format(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = raw_rides(spark, data_dir)
    return raw.select(
        "trip_id",
        times.parse_any_time("trip_start_time").alias("start_ts"),
        times.parse_any_time("trip_stop_time").alias("stop_ts"),
        times.matched_format("trip_start_time").alias("start_format"),
    )


def trip_time_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.time_consistency(ingest_ops.load_ride_extracts(raw_rides(spark, data_dir)))


def extract_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.extract_row_counts(raw_rides(spark, data_dir))


def extract_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.extract_overlap(raw_rides(spark, data_dir))


def late_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.late_rows(raw_rides(spark, data_dir))
