"""The yearly ridership job and its parts.

Load the delivered ride rows and type their times, drop trips without a start
and add the month label and start hour, then count trips per month, build the
hour-by-month matrix and compare every trip's duration with its peers. Each
part is also a job of its own taking a Spark session and the data folder.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelens.functions.calendar import HOUR_COL, MONTH_COL, YEAR_COL, hour_of_day, month_label, month_number
from ridelens.operators import calendar as cal_ops
from ridelens.operators import checks as check_ops
from ridelens.operators import demand as demand_ops
from ridelens.operators import ingest as ingest_ops
from ridelens.operators import peers as peer_ops
from ridelens.plans.quality import clean_trip_rows
from ridelens.session import commit_run, latest_run, start_run, use_utc, work_dir
from ridelens.sources.tables import PAST_RIDES, RIDE_COLUMNS, RIDES, read_corrections, read_rides, read_table


def typed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return ingest_ops.load_ride_extracts(read_rides(spark, data_dir))


def enriched_trips(spark: SparkSession, data_dir: str, enriched_dir: str | None = None) -> DataFrame:
    """The enriched trips: the current table that :func:`write_enriched` keeps in ``enriched_dir``, or a plan that makes them."""
    if enriched_dir is not None:
        use_utc(spark)
        return spark.read.parquet(f"{latest_run(spark, enriched_dir)}/enriched")
    return cal_ops.enrich_calendar(typed_trips(spark, data_dir))


def write_typed(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write every delivered ride row, with both trip times parsed in place, as a new run; return the written table."""
    run = start_run(output_dir)
    typed_trips(spark, data_dir).write.parquet(f"{run}/trips")
    commit_run(spark, output_dir, run)
    return spark.read.parquet(f"{run}/trips")


def load_ride_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed trip table, written anew from every delivered row."""
    return write_typed(spark, data_dir, work_dir(spark, "load_ride_extracts"))


def write_enriched(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Write the enriched trips under ``output_dir`` and return the written table.

    The counts, the matrix and the peer statistics all read the enriched rows;
    given this folder as their ``enriched_dir``, they read the table committed
    last. It is computed once and survives the loss of executors, unlike an
    in-memory cache.
    """
    run = start_run(output_dir)
    enriched_trips(spark, data_dir).write.parquet(f"{run}/enriched")
    commit_run(spark, output_dir, run)
    return spark.read.parquet(f"{run}/enriched")


def enrich_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with a start time plus month label and start hour, kept for reuse."""
    return write_enriched(spark, data_dir, work_dir(spark, "enrich_calendar"))


def monthly_counts(spark: SparkSession, data_dir: str, enriched_dir: str | None = None) -> DataFrame:
    return demand_ops.monthly_counts(enriched_trips(spark, data_dir, enriched_dir))


def hour_month_matrix(spark: SparkSession, data_dir: str, enriched_dir: str | None = None) -> DataFrame:
    return demand_ops.hour_month_matrix(enriched_trips(spark, data_dir, enriched_dir))


def peer_duration_stats(spark: SparkSession, data_dir: str, enriched_dir: str | None = None) -> DataFrame:
    return peer_ops.peer_duration_stats(enriched_trips(spark, data_dir, enriched_dir))


def peer_stats_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peer statistics of this and the past year's trips, each compared within its own calendar year (``Anio``)."""
    use_utc(spark)
    both = read_rides(spark, data_dir).unionByName(read_table(spark, data_dir, PAST_RIDES))
    enriched = cal_ops.enrich_calendar(ingest_ops.load_ride_extracts(both)).withColumn(YEAR_COL, F.year("trip_start_time"))
    stats = peer_ops.peer_duration_stats(enriched, keys=[YEAR_COL, *peer_ops.PEER_KEYS])
    return stats.select(*RIDE_COLUMNS, YEAR_COL, MONTH_COL, HOUR_COL, *peer_ops.PEER_COLUMNS)


def trip_lookup(spark: SparkSession, data_dir: str, trip_id: int = check_ops.CHECKED_TRIP_ID) -> DataFrame:
    """Peer statistics of one trip, by default the trip the yearly job is checked on."""
    return peer_ops.trip_lookup(enriched_trips(spark, data_dir), trip_id)


def peer_stats_for_trips(
    spark: SparkSession, data_dir: str, trip_ids: Iterable[int] | None = None
) -> DataFrame:
    """Peer statistics for a set of trips at once.

    Without an explicit list, the trips under review are looked up: every trip
    named by a correction in ``ride_corrections``.
    """
    enriched = enriched_trips(spark, data_dir)
    ids = read_corrections(spark, data_dir).select("trip_id") if trip_ids is None else trip_ids
    rows = peer_ops.peer_stats_for_trips(enriched, ids)
    return rows.select(
        "trip_id", "from_station_id", MONTH_COL, "Hora", "trip_duration_seconds", *peer_ops.PEER_COLUMNS
    )


def peer_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return peer_ops.peer_group_sizes(enriched_trips(spark, data_dir))


def peer_median_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return peer_ops.peer_median(enriched_trips(spark, data_dir))


def peer_stats_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    return peer_ops.route_peer_stats(enriched_trips(spark, data_dir))


def duration_outliers(spark: SparkSession, data_dir: str, threshold: float = 200.0) -> DataFrame:
    return peer_ops.duration_outliers(peer_duration_stats(spark, data_dir), threshold)


def reconcile_monthly_counts(
    spark: SparkSession,
    data_dir: str,
    expected: Iterable[tuple[str, Sequence[int]]] = check_ops.CONTROL_MONTHLY_TOTALS,
) -> DataFrame:
    """Trips per month label against control totals; a month may accept several totals."""
    counts = demand_ops.monthly_counts(enriched_trips(spark, data_dir))
    return check_ops.reconcile_counts(spark, counts, MONTH_COL, expected)


def reconcile_ridership_totals(spark: SparkSession, data_dir: str, expected: DataFrame | None = None) -> DataFrame:
    """Delivered rows against control totals: the whole delivery, each month and each hour of each month.

    ``expected`` holds (Mes, Hora, accepted), an array of totals; a null Hora
    means the whole month, and both null the whole delivery, rows without a
    start included. Without it, the numbers of clean trips are the totals.
    """
    keys = [MONTH_COL, HOUR_COL]

    def totals(trips: DataFrame) -> DataFrame:
        start = F.col("trip_start_time")
        return check_ops.level_totals(trips.select(month_label(month_number(start)).alias(MONTH_COL), hour_of_day(start).alias(HOUR_COL)), keys)

    if expected is None:
        clean = totals(clean_trip_rows(spark, data_dir, ["trip_start_time"]))
        expected = clean.select(*keys, F.array("count").alias("accepted"))
    return check_ops.reconcile_totals(totals(typed_trips(spark, data_dir)), expected, keys)


def ridership_growth_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per month against the year before, overall and at stations used in that month of both years."""
    this, past = (
        cal_ops.enrich_calendar(clean_trip_rows(spark, data_dir, ["trip_start_time", "from_station_id"], table))
        for table in (RIDES, PAST_RIDES)
    )
    return demand_ops.monthly_growth(this, past)


def reconcile_trip_values(
    spark: SparkSession,
    data_dir: str,
    expected: Iterable[tuple[int, str, float]] = check_ops.CHECKED_TRIP_VALUES,
    tol: float = check_ops.CHECK_TOLERANCE,
) -> DataFrame:
    """Peer statistics of chosen trips against expected values within ``tol``."""
    expected = list(expected)
    ids = sorted({int(e[0]) for e in expected})
    rows = peer_ops.peer_stats_for_trips(enriched_trips(spark, data_dir), ids)
    return check_ops.reconcile_values(
        spark, rows, ["trip_id"], list(peer_ops.PEER_COLUMNS), expected, tol, key_types=[T.LongType()]
    )


def run_year_report(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Run the whole yearly job from ``input_dir`` into ``output_dir``.

    Writes ``trips`` (typed rows), ``enriched`` (with month and hour), ``monthly_counts``, ``hour_month_matrix`` and
    ``peer_stats`` into a new run folder under ``output_dir`` and commits it as
    the current run, replacing the earlier run's outputs without deleting them;
    returns the written peer statistics. All three analyses read the written
    enriched table, so they agree.
    """
    use_utc(spark)
    out = start_run(output_dir)
    ingest_ops.load_ride_extracts(read_rides(spark, input_dir)).write.parquet(f"{out}/trips")
    cal_ops.enrich_calendar(spark.read.parquet(f"{out}/trips")).write.parquet(f"{out}/enriched")
    enriched = spark.read.parquet(f"{out}/enriched")
    demand_ops.monthly_counts(enriched).coalesce(1).write.parquet(f"{out}/monthly_counts")
    demand_ops.hour_month_matrix(enriched).coalesce(1).write.parquet(f"{out}/hour_month_matrix")
    peer_ops.peer_duration_stats(enriched).write.parquet(f"{out}/peer_stats")
    commit_run(spark, output_dir, out)
    return spark.read.parquet(f"{out}/peer_stats")


def ridership_year_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly job into a fresh folder under the session's checkpoint folder."""
    return run_year_report(spark, data_dir, work_dir(spark, "ridership_year_report"))
