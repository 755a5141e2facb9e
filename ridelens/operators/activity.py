"""Demand over time on the clean trip table: per day, hour, weekday, station and route.

All counts are two-phase hash aggregates, combined map-side, so a hot station
or route costs one partial row per task. Windows only ever run over already
aggregated rows (days per station, months per station, routes per month),
whose size is bounded by the calendar and the station list, not by the
number of trips.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelens.functions.calendar import WEEKDAY_NAMES, days_in_month, iso_weekday
from ridelens.functions.measures import haversine_km, pct_deviation, speed_kmh
from ridelens.operators.joins import attach

ANNUAL = "Annual Member"
CASUAL = "Casual Member"
USER_CLASSES = ("annual_member", "casual_member", "unknown")

# Duration bands of the histogram, lower and upper bound in seconds, inclusive.
DURATION_BANDS = (
    ("0-299", 0, 299),
    ("300-599", 300, 599),
    ("600-899", 600, 899),
    ("900-1799", 900, 1799),
    ("1800-3599", 1800, 3599),
    ("3600-86399", 3600, 86399),
)


def _start_date() -> F.Column:
    return F.to_date("trip_start_time")


def daily_trip_counts(clean: DataFrame) -> DataFrame:
    u = F.col("user_type")
    return clean.groupBy(_start_date().alias("trip_date")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(u == F.lit(ANNUAL)).alias("member_trips"),
        F.count_if(u == F.lit(CASUAL)).alias("casual_trips"),
    )


def weekday_hour_matrix(clean: DataFrame, names: Sequence[str] = WEEKDAY_NAMES) -> DataFrame:
    """Trips per start hour (rows) and ISO weekday (columns mon..sun); empty cells NULL."""
    day = F.element_at(F.array(*[F.lit(n) for n in names]), iso_weekday("trip_start_time"))
    rows = clean.select(F.hour("trip_start_time").alias("hora"), day.alias("weekday"))
    return rows.groupBy("hora").pivot("weekday", list(names)).count().select("hora", *names)


def user_class(user_type: str = "user_type") -> F.Column:
    u = F.col(user_type)
    return (
        F.when(u == F.lit(ANNUAL), F.lit("annual_member"))
        .when(u == F.lit(CASUAL), F.lit("casual_member"))
        .otherwise(F.lit("unknown"))
    )


def user_type_month_matrix(clean: DataFrame) -> DataFrame:
    rows = clean.select(F.month("trip_start_time").alias("month"), user_class().alias("cls"))
    return rows.groupBy("month").pivot("cls", list(USER_CLASSES)).count().select("month", *USER_CLASSES)


def station_daily_flow(clean: DataFrame) -> DataFrame:
    """Departures and arrivals per station and day, and the net change.

    Both sides are tagged rows of one union feeding one aggregate, so the flow
    needs a single shuffle and no join.
    """
    dep = clean.where(F.col("from_station_id").isNotNull()).select(
        F.col("from_station_id").alias("station_id"),
        _start_date().alias("flow_date"),
        F.lit(1).alias("d"),
        F.lit(0).alias("a"),
    )
    arr = clean.where(F.col("to_station_id").isNotNull() & F.col("trip_stop_time").isNotNull()).select(
        F.col("to_station_id").alias("station_id"),
        F.to_date("trip_stop_time").alias("flow_date"),
        F.lit(0).alias("d"),
        F.lit(1).alias("a"),
    )
    flow = dep.unionByName(arr).groupBy("station_id", "flow_date").agg(
        F.sum("d").cast("bigint").alias("departures"), F.sum("a").cast("bigint").alias("arrivals")
    )
    return flow.withColumn("net", F.col("arrivals") - F.col("departures"))


def _routes(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("from_station_id").isNotNull() & F.col("to_station_id").isNotNull())


def route_counts(clean: DataFrame) -> DataFrame:
    return _routes(clean).groupBy("from_station_id", "to_station_id").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("trip_duration_seconds").alias("mean_duration")
    )


def top_routes_per_month(clean: DataFrame, k: int = 10) -> DataFrame:
    """Busiest ordered pairs per month; rank = 1 + pairs with more trips, ties at the cut kept."""
    per = (
        _routes(clean)
        .groupBy(F.month("trip_start_time").alias("month"), "from_station_id", "to_station_id")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    w = Window.partitionBy("month").orderBy(F.col("trips").desc())
    return per.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


def peak_hour_per_station(clean: DataFrame) -> DataFrame:
    """Per origin station the start hour with most departures, the smallest hour on ties."""
    per_hour = (
        clean.where(F.col("from_station_id").isNotNull())
        .groupBy(F.col("from_station_id").alias("station_id"), F.hour("trip_start_time").alias("h"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = per_hour.groupBy("station_id").agg(
        F.max(F.struct(F.col("n"), (-F.col("h")).alias("neg_h"))).alias("best"),
        F.sum("n").alias("total_trips"),
    )
    return best.select(
        "station_id",
        (-F.col("best.neg_h")).alias("peak_hour"),
        F.col("best.n").alias("trips"),
        F.col("total_trips").cast("bigint").alias("total_trips"),
    )


def station_monthly_rank(clean: DataFrame) -> DataFrame:
    per = (
        clean.where(F.col("from_station_id").isNotNull())
        .groupBy(F.month("trip_start_time").alias("month"), F.col("from_station_id").alias("station_id"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    by_month = Window.partitionBy("month")
    return per.select(
        "month",
        "station_id",
        "trips",
        F.dense_rank().over(by_month.orderBy(F.col("trips").desc())).alias("rank"),
        (F.col("trips") / F.sum("trips").over(by_month)).alias("share"),
    )


def duration_summary_by_user_type(clean: DataFrame) -> DataFrame:
    d = "trip_duration_seconds"
    return clean.groupBy("user_type").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(d).alias("mean_duration"),
        F.min(d).alias("min_duration"),
        F.max(d).alias("max_duration"),
        F.stddev_samp(d).alias("stddev_duration"),
    )


def duration_band(duration: str = "trip_duration_seconds") -> F.Column:
    d = F.col(duration)
    expr = F.when(d.isNull(), F.lit("null")).when(d < 0, F.lit("negative"))
    for label, lo, hi in DURATION_BANDS:
        expr = expr.when((d >= lo) & (d <= hi), F.lit(label))
    return expr.otherwise(F.lit("86400+"))


def duration_histogram(clean: DataFrame) -> DataFrame:
    return clean.groupBy(duration_band().alias("band")).agg(F.count(F.lit(1)).alias("trips"))


def round_trip_share(clean: DataFrame) -> DataFrame:
    per = (
        clean.where(F.col("from_station_id").isNotNull())
        .groupBy(F.col("from_station_id").alias("station_id"))
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(F.col("to_station_id") == F.col("from_station_id")).alias("round_trips"),
        )
    )
    return per.withColumn("share", F.col("round_trips") / F.col("trips"))


def month_hour_user_cube(clean: DataFrame) -> DataFrame:
    """Counts for all 8 groupings of month, hour and user type; level flags the summed-over columns."""
    rows = clean.select(
        F.month("trip_start_time").alias("month"), F.hour("trip_start_time").alias("hour"), "user_type"
    )
    return rows.cube("month", "hour", "user_type").agg(
        F.grouping_id().cast("int").alias("level"), F.count(F.lit(1)).alias("trips")
    ).select("month", "hour", "user_type", "level", "trips")


def _station_days(clean: DataFrame) -> DataFrame:
    return (
        clean.where(F.col("from_station_id").isNotNull())
        .groupBy(F.col("from_station_id").alias("station_id"), _start_date().alias("trip_date"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )


def station_rolling_7day(clean: DataFrame) -> DataFrame:
    """Departures per station and day with the total of the 7 calendar days ending that day."""
    days = _station_days(clean)
    w = Window.partitionBy("station_id").orderBy(F.unix_date("trip_date")).rangeBetween(-6, 0)
    return days.withColumn("trips_7d", F.sum("trips").over(w).cast("bigint"))


def station_month_over_month(clean: DataFrame) -> DataFrame:
    per = (
        clean.where(F.col("from_station_id").isNotNull())
        .groupBy(F.col("from_station_id").alias("station_id"), F.month("trip_start_time").alias("month"))
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    prev_w = Window.partitionBy("station_id").orderBy("month").rangeBetween(-1, -1)
    prev = F.when(F.col("month") == 1, F.lit(None).cast("bigint")).otherwise(
        F.coalesce(F.sum("trips").over(prev_w).cast("bigint"), F.lit(0).cast("bigint"))
    )
    return per.withColumn("prev_trips", prev).withColumn(
        "change_pct", pct_deviation(F.col("trips"), F.col("prev_trips"))
    )


def cumulative_daily_trips(clean: DataFrame) -> DataFrame:
    """Trips per day and the running total.

    The running total is one ordered window over the per-day rows, a table of
    at most one row per calendar day.
    """
    days = clean.groupBy(_start_date().alias("trip_date")).agg(F.count(F.lit(1)).alias("trips"))
    w = Window.orderBy("trip_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.withColumn("cumulative_trips", F.sum("trips").over(w).cast("bigint"))


def year_hours(year: int) -> tuple[str, str]:
    return f"{year}-01-01 00:00:00", f"{year}-12-31 23:00:00"


def station_hourly_series(clean: DataFrame, stations: DataFrame, year: int = 2018) -> DataFrame:
    """Departures of every known station in every hour of ``year``, zero hours included.

    The grid (stations x hours) and the trips are stacked and summed in one
    aggregate: no join of the grid with the trips.
    """
    first, last = year_hours(year)
    lo, hi = F.to_timestamp(F.lit(first)), F.to_timestamp(F.lit(last))
    ids = stations.select("station_id")
    spread = max(1, clean.sparkSession.sparkContext.defaultParallelism)
    # The station list is tiny but its grid is not: spread the ids before exploding
    # so every task generates only its share of the station-hours.
    grid = ids.repartition(spread, "station_id").select(
        "station_id",
        F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))).alias("hour_start"),
        F.lit(0).alias("n"),
    )
    hour = F.date_trunc("hour", "trip_start_time")
    deps = clean.where(F.col("from_station_id").isNotNull() & (hour >= lo) & (hour <= hi)).select(
        F.col("from_station_id").alias("station_id"), hour.alias("hour_start"), F.lit(1).alias("n")
    )
    known = attach(deps, ids.distinct(), ["station_id"], how="left_semi")
    return (
        grid.unionByName(known)
        .groupBy("station_id", "hour_start")
        .agg(F.sum("n").cast("bigint").alias("departures"))
    )


def trips_in_progress_hourly(clean: DataFrame, year: int = 2018) -> DataFrame:
    """Bikes out on trips during each hour of ``year``.

    Each trip adds +1 at its start hour and -1 after its stop hour; a running
    sum over the 8,760 hours (one ordered window over a fixed-size table) gives
    the number in progress, however long the trips are.
    """
    first, last = year_hours(year)
    lo, hi = F.to_timestamp(F.lit(first)), F.to_timestamp(F.lit(last))
    trips = clean.where(
        F.col("trip_stop_time").isNotNull() & (F.col("trip_stop_time") >= F.col("trip_start_time"))
    )
    starts = trips.select(F.greatest(F.date_trunc("hour", "trip_start_time"), lo).alias("h"), F.lit(1).alias("d"))
    ends = trips.select(
        F.greatest(F.date_trunc("hour", "trip_stop_time") + F.expr("INTERVAL 1 HOUR"), lo).alias("h"),
        F.lit(-1).alias("d"),
    )
    grid = clean.sparkSession.range(1).select(
        F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))).alias("h"), F.lit(0).alias("d")
    )
    deltas = grid.unionByName(starts.unionByName(ends).where(F.col("h") <= hi)).groupBy("h").agg(
        F.sum("d").alias("d")
    )
    w = Window.orderBy("h").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return deltas.select(F.col("h").alias("hour_start"), F.sum("d").over(w).cast("bigint").alias("in_progress"))


def trip_distance_speed(clean: DataFrame, stations: DataFrame) -> DataFrame:
    pos = stations.select("station_id", "lat", "lon")
    frm = pos.select(F.col("station_id").alias("from_station_id"), F.col("lat").alias("lat1"), F.col("lon").alias("lon1"))
    to = pos.select(F.col("station_id").alias("to_station_id"), F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
    trips = clean.select("trip_id", "from_station_id", "to_station_id", "trip_duration_seconds")
    joined = attach(attach(trips, frm, ["from_station_id"]), to, ["to_station_id"])
    dist = haversine_km("lat1", "lon1", "lat2", "lon2")
    return joined.select("trip_id", dist.alias("distance_km"), "trip_duration_seconds").select(
        "trip_id", "distance_km", speed_kmh("distance_km", "trip_duration_seconds").alias("speed_kmh")
    )


def district_month_counts(clean: DataFrame, stations: DataFrame) -> DataFrame:
    districts = stations.select(F.col("station_id").alias("from_station_id"), "district")
    rows = attach(clean.select("from_station_id", "trip_start_time"), districts, ["from_station_id"])
    return rows.groupBy("district", F.month("trip_start_time").alias("month")).agg(
        F.count(F.lit(1)).alias("trips")
    )


def station_dock_usage(clean: DataFrame, stations: DataFrame) -> DataFrame:
    per = (
        clean.where(F.col("from_station_id").isNotNull())
        .groupBy(F.col("from_station_id").alias("station_id"), F.month("trip_start_time").alias("month"))
        .agg(F.count(F.lit(1)).alias("departures"), F.max(days_in_month("trip_start_time")).alias("days"))
    )
    caps = stations.select("station_id", "capacity")
    joined = attach(per, caps, ["station_id"], how="inner")
    per_dock = F.try_divide(F.col("departures"), F.col("capacity") * F.col("days"))
    return joined.select("station_id", "month", "departures", "capacity", per_dock.alias("per_dock_day"))
