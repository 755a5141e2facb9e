"""Estimates over the clean trips: distinct routes, duration quantiles, heavy routes, samples.

Distinct counts use HyperLogLog++ and quantiles a mergeable quantile sketch,
both combined map-side, so memory per group stays fixed however many trips a
group holds. Heavy routes are counted exactly: routes are a bounded key space
(station pairs), so the exact per-route count is a cheap aggregate and beats
any sketch on accuracy. Samples are drawn with a seeded hash of the trip id,
so the same seed picks the same trips whatever the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.5, 0.9, 0.99)


def _routes(clean: DataFrame) -> DataFrame:
    return clean.where(F.col("from_station_id").isNotNull() & F.col("to_station_id").isNotNull())


def approx_distinct_routes_per_month(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    route = F.struct("from_station_id", "to_station_id")
    return _routes(clean).groupBy(F.month("trip_start_time").alias("month")).agg(
        F.approx_count_distinct(route, rsd).alias("distinct_routes")
    )


def approx_duration_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per origin station: number of durations and the approximate p50, p90 and p99 (actual durations)."""
    rows = clean.where(F.col("from_station_id").isNotNull() & F.col("trip_duration_seconds").isNotNull())
    q = F.percentile_approx("trip_duration_seconds", list(QUANTILES), accuracy)
    per = rows.groupBy(F.col("from_station_id").alias("station_id")).agg(
        F.count(F.lit(1)).alias("durations"), q.alias("q")
    )
    return per.select(
        "station_id",
        "durations",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def heavy_routes(clean: DataFrame, phi: float = 0.005) -> DataFrame:
    """Ordered pairs carrying at least ``phi`` of all trips with both stations known, with their counts."""
    per = _routes(clean).groupBy("from_station_id", "to_station_id").agg(F.count(F.lit(1)).alias("approx_trips"))
    total = per.agg(F.sum("approx_trips")).first()[0] or 0
    return per.where(F.col("approx_trips") >= F.lit(phi * total))


def hash_uniform(key: str, seed: int) -> F.Column:
    """A value in [0, 1) that depends only on ``key`` and ``seed``."""
    h = F.xxhash64(F.col(key), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1))
    return h / F.lit(float(1 << 53))


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: str = "trip_id") -> DataFrame:
    """Keep each row independently with probability ``fraction``, reproducibly for a seed."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must be in [0, 1]")
    return df.where(hash_uniform(key, seed) < F.lit(fraction))
