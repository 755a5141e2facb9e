"""Deduplicating delivered trip rows and checking them against the record rules.

A trip can be delivered several times: as identical copies, again in the next
quarter's extract, or revised there. The clean trip table keeps one row per
trip, its latest delivered version. Choosing it is an aggregate combined
map-side, so a trip delivered a great many times never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.times import MDY_PATTERN, parse_any_time, parse_time
from ridelens.operators.ingest import load_ride_extracts
from ridelens.operators.joins import measured, null_safe_join

#: So many repeated keys are broadcast at most; a row of one key takes some 50 bytes.
REPEATED_LIMIT_KEYS = 4_000_000

# Rule codes of the record checks, in ascending order as reported.
RULE_CODES = ("bad_start", "bad_stop", "negative_duration", "no_duration", "no_from_station")


def latest_version(rows: DataFrame, key: str = "trip_id", order: Sequence[str] = ("received_at", "source_file")) -> DataFrame:
    """One row per ``key``: greatest ``order`` columns first, then the remaining columns as tie-break."""
    cols = rows.columns
    rest = [c for c in cols if c not in order]
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])
    best = rows.groupBy(key).agg(F.max(packed).alias("__best"))
    # The key comes from the grouping, so that Spark applies later filters on it before the aggregate.
    return best.select(*[F.col(key) if c == key else F.col(f"__best.{c}").alias(c) for c in cols])


def split_repeated(
    rows: DataFrame, key: str = "trip_id", limit_keys: int = REPEATED_LIMIT_KEYS
) -> tuple[DataFrame, DataFrame]:
    """(rows whose ``key`` occurs once, rows whose ``key`` occurs more often).

    Only keys are shuffled to tell them apart. The second table is written, so
    that work on it does not scan all rows. With more than ``limit_keys``
    repeated keys it holds all rows.
    """
    repeated, keys = measured(rows.groupBy(key).count().where("count > 1").select(key))
    if keys > limit_keys:
        return rows.where(F.lit(False)), rows
    several, _ = measured(null_safe_join(rows, repeated, [key], "left_semi", broadcast_side=True))
    return null_safe_join(rows, repeated, [key], "left_anti", broadcast_side=True), several


def split_parsable(typed: DataFrame, ts_col: str = "trip_start_time") -> tuple[DataFrame, DataFrame]:
    """(rows with a parsed start, rows whose start is NULL)."""
    ts = F.col(ts_col)
    return typed.where(ts.isNotNull()), typed.where(ts.isNull())


def clean_trips(typed: DataFrame) -> DataFrame:
    """The clean trip table: rows with a start, one per trip_id, its latest delivery."""
    good, _ = split_parsable(typed)
    return latest_version(good)


def clean_delivered_trips(raw: DataFrame) -> DataFrame:
    """The clean trip table of delivered rows whose times are still text.

    The same trips as :func:`clean_trips` of the typed rows. Few trips are
    delivered more than once, and only their rows are sorted and shuffled.
    """
    once, several = split_repeated(raw)
    return split_parsable(load_ride_extracts(once))[0].unionByName(clean_trips(load_ride_extracts(several)))


def rule_failures(raw: DataFrame, pattern: str = MDY_PATTERN) -> Column:
    """Array of the rule codes a raw ride row fails, ascending, empty when it passes."""
    d = F.col("trip_duration_seconds")
    checks = {
        "bad_start": parse_time("trip_start_time", pattern).isNull(),
        "bad_stop": parse_time("trip_stop_time", pattern).isNull(),
        "negative_duration": d < 0,
        "no_duration": d.isNull(),
        "no_from_station": F.col("from_station_id").isNull(),
    }
    return F.array_compact(F.array(*[F.when(checks[code], F.lit(code)) for code in RULE_CODES]))


def validate_records(raw: DataFrame, pattern: str = MDY_PATTERN) -> DataFrame:
    """Raw rows failing at least one rule, every raw column plus ``reasons``."""
    return raw.withColumn("reasons", rule_failures(raw, pattern)).where(F.size("reasons") > 0)


def split_valid(raw: DataFrame, pattern: str = MDY_PATTERN) -> tuple[DataFrame, DataFrame]:
    """(rows passing every rule, failing rows with their reasons)."""
    checked = raw.withColumn("reasons", rule_failures(raw, pattern))
    return checked.where(F.size("reasons") == 0).drop("reasons"), checked.where(F.size("reasons") > 0)


def time_consistency(typed: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Recorded duration against the seconds between start and stop; times carry whole minutes."""
    rows = typed.where(
        F.col("trip_start_time").isNotNull()
        & F.col("trip_stop_time").isNotNull()
        & F.col("trip_duration_seconds").isNotNull()
    )
    elapsed = F.unix_seconds("trip_stop_time") - F.unix_seconds("trip_start_time")
    return (
        rows.select("trip_id", "trip_duration_seconds", elapsed.alias("elapsed_seconds"))
        .withColumn("diff_seconds", F.col("elapsed_seconds") - F.col("trip_duration_seconds"))
        .withColumn("consistent", F.abs("diff_seconds") < F.lit(tolerance_seconds))
    )


def extract_row_counts(raw: DataFrame, pattern: str = MDY_PATTERN) -> DataFrame:
    """Per extract file: delivered rows, distinct trips, rows whose start does not parse."""
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.countDistinct("trip_id").alias("distinct_trips"),
        F.count_if(parse_time("trip_start_time", pattern).isNull()).alias("unparsed_starts"),
    )


def extract_overlap(raw: DataFrame) -> DataFrame:
    """Trips delivered in more than one extract, the extracts, the rows and the distinct versions."""
    content = [c for c in raw.columns if c not in ("source_file", "received_at")]
    per_trip = raw.groupBy("trip_id").agg(
        F.sort_array(F.collect_set("source_file")).alias("files"),
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.struct(*content)).alias("versions"),
    )
    return per_trip.where(F.size("files") >= 2)


def file_quarter(source_file: Column | str) -> Column:
    """The quarter digit that follows '_q' in an extract file name, NULL if there is none."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(c, r"_q(\d)", 1).try_cast("int")


def late_rows(raw: DataFrame) -> DataFrame:
    """Rows delivered in an extract for a later quarter than the trip's start quarter."""
    start_q = F.quarter(parse_any_time("trip_start_time"))
    rows = raw.select(
        "source_file", "received_at", start_q.alias("start_quarter"), file_quarter("source_file").alias("fq")
    ).where(F.col("start_quarter") < F.col("fq"))
    return rows.groupBy("source_file", "start_quarter").agg(
        F.count(F.lit(1)).alias("rows"), F.min("received_at").alias("first_received")
    )
