"""Comparing each trip's duration with its peers.

Peers of a trip are the trips that share its peer key: by default the origin
station, month label and start hour, the trip itself and its repeats included,
with a NULL station forming one group. The statistics are what a window
partitioned by the key computes, but they are built as an aggregate joined
back to the trips: the aggregate is combined map-side so a hot group costs one
partial row per task, and the per-group table (bounded by stations x 12 x 24
for the default key) is broadcast after its size is measured. The trip table
itself is never shuffled, and no task ever holds a whole peer group.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.calendar import HOUR_COL, MONTH_COL
from ridelens.functions.measures import pct_deviation
from ridelens.operators.joins import DEFAULT_BROADCAST_LIMIT_ROWS, attach, null_safe_join

PEER_KEYS = ("from_station_id", MONTH_COL, HOUR_COL)
ROUTE_PEER_KEYS = ("from_station_id", "to_station_id", MONTH_COL, HOUR_COL)
DURATION = "trip_duration_seconds"
PEER_COLUMNS = ("dur_media", "dur_min", "dur_max", "diff_dur_porc")


def peer_group_stats(df: DataFrame, value: str = DURATION, keys: Sequence[str] = PEER_KEYS) -> DataFrame:
    """Mean, minimum and maximum of the non-NULL values of each peer group."""
    return df.groupBy(*keys).agg(
        F.avg(value).alias("dur_media"),
        F.min(value).alias("dur_min"),
        F.max(value).alias("dur_max"),
    )


def _with_deviation(df: DataFrame, value: str) -> DataFrame:
    return df.withColumn("diff_dur_porc", pct_deviation(F.col(value), F.col("dur_media")))


def peer_duration_stats(
    enriched: DataFrame,
    value: str = DURATION,
    keys: Sequence[str] = PEER_KEYS,
    broadcast_limit_rows: int = DEFAULT_BROADCAST_LIMIT_ROWS,
) -> DataFrame:
    """Every row with its peers' mean, min and max of ``value`` and its percentage deviation.

    Builds and measures the per-group table when called (one partial-aggregate
    pass); the returned plan is lazy otherwise.
    """
    stats = peer_group_stats(enriched, value, keys)
    joined = attach(enriched, stats, keys, how="left", broadcast_limit_rows=broadcast_limit_rows)
    return _with_deviation(joined, value)


def peer_group_sizes(enriched: DataFrame, value: str = DURATION, keys: Sequence[str] = PEER_KEYS) -> DataFrame:
    """Rows per peer group and how many of them carry a value."""
    return enriched.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trips"), F.count(value).alias("with_duration")
    )


def peer_median(enriched: DataFrame, value: str = DURATION, keys: Sequence[str] = PEER_KEYS) -> DataFrame:
    """Exact median of each peer group's non-NULL values (mean of the middle two for an even count).

    The exact percentile keeps one count per distinct value, merged map-side,
    so its memory follows the number of distinct durations, not of trips.
    """
    return enriched.groupBy(*keys).agg(
        F.count(value).alias("durations"), F.median(value).cast("double").alias("median_duration")
    )


def route_peer_stats(
    enriched: DataFrame,
    value: str = DURATION,
    keys: Sequence[str] = ROUTE_PEER_KEYS,
    broadcast_limit_rows: int = DEFAULT_BROADCAST_LIMIT_ROWS,
) -> DataFrame:
    """Each trip against trips on the same route, month and hour: mean, count and deviation."""
    stats = enriched.groupBy(*keys).agg(
        F.avg(value).alias("route_mean"), F.count(F.lit(1)).alias("route_trips")
    )
    joined = attach(enriched.select("trip_id", value, *keys), stats, keys, broadcast_limit_rows=broadcast_limit_rows)
    return joined.select(
        "trip_id",
        "route_mean",
        "route_trips",
        pct_deviation(F.col(value), F.col("route_mean")).alias("diff_pct"),
    )


def duration_outliers(peer_stats: DataFrame, threshold: float = 200.0) -> DataFrame:
    """Trips whose duration exceeds their peers' mean by more than ``threshold`` percent."""
    return peer_stats.where(F.col("diff_dur_porc") > F.lit(threshold)).select(
        "trip_id", "from_station_id", MONTH_COL, HOUR_COL, DURATION, "dur_media", "diff_dur_porc"
    )


def latest_row_per_trip(rows: DataFrame, order_col: str = "received_at") -> DataFrame:
    """One row per trip_id: the one with the greatest ``order_col`` (any one without it).

    A map-side combining aggregate, so a trip delivered many times costs one
    partial row per task.
    """
    cols = rows.columns
    if order_col in cols:
        best = F.max_by(F.struct(*cols), F.col(order_col))
    else:
        best = F.max(F.struct(*cols))
    picked = rows.groupBy("trip_id").agg(best.alias("__row"))
    return picked.select(*[F.col(f"__row.{c}").alias(c) for c in cols])


def peer_stats_for_trips(
    enriched: DataFrame,
    trip_ids: Iterable[int] | DataFrame,
    value: str = DURATION,
    keys: Sequence[str] = PEER_KEYS,
    broadcast_limit_rows: int = DEFAULT_BROADCAST_LIMIT_ROWS,
) -> DataFrame:
    """Full peer-statistics rows for chosen trips, one per trip id (its latest delivered row).

    Statistics cover all enriched rows. For a list of ids the lookup reads only
    the peer groups the chosen trips belong to: the list bounds the number of
    target rows and groups, so both are broadcast. For ids given as a table the
    per-group table of all groups is built and attached with a measured join.
    """
    if isinstance(trip_ids, DataFrame):
        ids = trip_ids.select(F.col("trip_id").cast("bigint").alias("trip_id")).distinct()
        targets = latest_row_per_trip(enriched.join(ids, "trip_id", "left_semi"))
        stats = peer_group_stats(enriched, value, keys)
        return _with_deviation(attach(targets, stats, keys, broadcast_limit_rows=broadcast_limit_rows), value)

    id_list = sorted({int(t) for t in trip_ids})
    if not id_list:
        vtype = enriched.schema[value].dataType
        none = enriched.limit(0).withColumns(
            {
                "dur_media": F.lit(None).cast("double"),
                "dur_min": F.lit(None).cast(vtype),
                "dur_max": F.lit(None).cast(vtype),
            }
        )
        return _with_deviation(none, value)
    targets = latest_row_per_trip(enriched.where(F.col("trip_id").isin(id_list)))
    target_keys = targets.select(*keys).distinct()
    peers = null_safe_join(enriched, target_keys, keys, how="left_semi", broadcast_side=True)
    stats = peer_group_stats(peers, value, keys)
    return _with_deviation(null_safe_join(targets, stats, keys, how="left", broadcast_side=True), value)


def trip_lookup(enriched: DataFrame, trip_id: int, **kwargs) -> DataFrame:
    """The peer-statistics row of one trip; no row when the trip is unknown."""
    return peer_stats_for_trips(enriched, [trip_id], **kwargs)
