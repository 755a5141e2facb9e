"""Reconciling results with control values, as report tables.

Instead of asserting values one at a time on the driver, a check joins the
computed table with the expected values on the cluster and returns one report
row per key, with an ``ok`` flag. A missing side is reported, never dropped.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The stacked year's trip totals per month label that the yearly ridership job is
# checked against; March has two accepted totals.
CONTROL_MONTHLY_TOTALS = (
    ("Abr", (94783,)),
    ("Ago", (281219,)),
    ("Dic", (83324,)),
    ("Ene", (43859,)),
    ("Feb", (49731,)),
    ("Jul", (286316,)),
    ("Jun", (250837,)),
    ("Mar", (84959, 84969)),
    ("May", (212750,)),
    ("Nov", (104287,)),
    ("Oct", (175879,)),
    ("Sep", (255001,)),
)

# Peer statistics the yearly job is checked against for trip 2970611.
CHECKED_TRIP_ID = 2970611
CHECKED_TRIP_VALUES = (
    (2970611, "dur_media", 783.366666667),
    (2970611, "diff_dur_porc", 44.24918088591975),
    (2970611, "dur_min", 167.0),
    (2970611, "dur_max", 2333.0),
)
CHECK_TOLERANCE = 0.001


def reconcile_counts(
    spark: SparkSession,
    counts: DataFrame,
    key: str,
    expected: Iterable[tuple[str, Sequence[int]]],
    count_col: str = "count",
) -> DataFrame:
    """Compare counts per key with accepted totals; one row per key on either side."""
    exp_schema = T.StructType(
        [T.StructField(key, T.StringType()), T.StructField("accepted", T.ArrayType(T.LongType()))]
    )
    exp = spark.createDataFrame([(k, [int(v) for v in totals]) for k, totals in expected], exp_schema)
    act = counts.select(F.col(key), F.col(count_col).cast("bigint").alias("actual"))
    joined = act.join(exp, key, "full_outer")
    ok = F.coalesce(F.array_contains(F.col("accepted"), F.col("actual")), F.lit(False))
    return joined.select(key, "actual", "accepted", ok.alias("ok"))


def reconcile_values(
    spark: SparkSession,
    rows: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    expected: Iterable[tuple],
    tol: float,
    key_types: Sequence[T.DataType] | None = None,
) -> DataFrame:
    """Compare measures of keyed rows with expected values within an absolute tolerance.

    ``expected`` holds tuples (key..., measure, value). ``rows`` must have at most
    one row per key. Too high and too low both fail; a missing row fails.
    """
    if tol < 0:
        raise ValueError("tol must be >= 0")
    key_types = key_types or [rows.schema[k].dataType for k in keys]
    exp_schema = T.StructType(
        [T.StructField(k, t) for k, t in zip(keys, key_types)]
        + [T.StructField("measure", T.StringType()), T.StructField("expected", T.DoubleType())]
    )
    exp = spark.createDataFrame([tuple(e[:-1]) + (float(e[-1]),) for e in expected], exp_schema)
    long = rows.select(
        *keys, *[F.col(m).cast("double").alias(m) for m in measures]
    ).unpivot(list(keys), list(measures), "measure", "actual")
    joined = exp.join(long, [*keys, "measure"], "left")
    ok = F.coalesce(F.abs(F.col("actual") - F.col("expected")) <= F.lit(float(tol)), F.lit(False))
    return joined.select(*keys, "measure", "actual", "expected", ok.alias("ok"))


def level_totals(enriched: DataFrame, keys: Sequence[str], count_col: str = "count") -> DataFrame:
    """Row counts overall and for each longer run of ``keys``, in one pass; keys beyond the level are null.

    A row whose first keys are known counts at those levels only. The overall
    count is there even without rows.
    """
    counts = enriched.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
    empty = counts.sparkSession.range(1).select(*[F.lit(None).cast(enriched.schema[k].dataType).alias(k) for k in keys], F.lit(0).alias(count_col))
    levels = []
    for size in range(len(keys) + 1):
        kept = [F.col(k) if i < size else F.lit(None).cast(enriched.schema[k].dataType) for i, k in enumerate(keys)]
        named = F.struct(*[c.alias(k) for c, k in zip(kept, keys, strict=True)])
        known = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys[:size]], F.lit(True))
        levels.append(F.when(known, named))
    each = counts.union(empty).select(F.explode(F.array_compact(F.array(*levels))).alias("level"), count_col)
    return each.groupBy("level").agg(F.sum(count_col).alias(count_col)).select("level.*", count_col)


def reconcile_totals(totals: DataFrame, expected: DataFrame, keys: Sequence[str], count_col: str = "count") -> DataFrame:
    """Compare totals with accepted ones by any number of keys, null matching null.

    ``expected`` holds the keys and ``accepted``, an array of totals. One row
    per combination on either side; one missing on a side is not ok.
    """
    named = expected.select(*[F.col(k).alias(f"__{k}") for k in keys], F.col("accepted").cast("array<bigint>").alias("accepted"))
    actual = totals.select(*keys, F.col(count_col).cast("bigint").alias("actual"))
    same = reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys])
    ok = F.coalesce(F.array_contains("accepted", F.col("actual")), F.lit(False))
    merged = [F.coalesce(k, f"__{k}").alias(k) for k in keys]
    return actual.join(named, same, "full_outer").select(*merged, "actual", "accepted", ok.alias("ok"))
