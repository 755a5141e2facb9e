"""Column functions on small rows built here, odd text included."""

import math
from datetime import datetime, timezone

from pyspark.sql import functions as F

from ridelens.functions import calendar, measures, times
from ridelens.functions.text import normalize_name

TEXTS = [
    ("1/3/2018 8:55", datetime(2018, 1, 3, 8, 55), "mdy"),
    ("01/05/2018 08:07", datetime(2018, 1, 5, 8, 7), "mdy"),
    ("2018-07-01 01:30:00", datetime(2018, 7, 1, 1, 30), "iso"),
    (" 1/3/2018 8:55", None, None),
    ("1/3/2018 8:55 ", None, None),
    ("n/a", None, None),
    ("", None, None),
    ("2/30/2018 1:00", None, None),
    ("1/3/2018 8:5", None, None),
    ("1/3/2018 24:00", None, None),
    (None, None, None),
]


def test_parse_any_time_and_matched_format(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TEXTS], "s string")
    got = df.select(times.parse_any_time("s").alias("ts"), times.matched_format("s").alias("f")).collect()
    assert [(r["ts"], r["f"]) for r in got] == [(ts, f) for _, ts, f in TEXTS]


def test_padded_pattern_needs_two_digits_and_round_trips_through_epoch(spark):
    df = spark.createDataFrame([("12/15/2018 10:30",), ("1/5/2018 7:13",)], "s string")
    row = df.select(times.parse_epoch_seconds("s").alias("e")).withColumn("ts", times.epoch_to_timestamp("e")).collect()
    assert row[0]["e"] == int(datetime(2018, 12, 15, 10, 30, tzinfo=timezone.utc).timestamp()) and row[0]["ts"] == datetime(2018, 12, 15, 10, 30)
    assert row[1]["e"] is None and row[1]["ts"] is None


def test_calendar_fields(spark):
    df = spark.createDataFrame(
        [(datetime(2018, 1, 1, 0, 5),), (datetime(2018, 12, 31, 23, 59),), (datetime(2018, 3, 11, 2, 30),)], "t timestamp"
    )
    got = df.select(
        calendar.month_label(calendar.month_number("t")).alias("m"),
        calendar.hour_of_day("t").alias("h"),
        calendar.iso_weekday("t").alias("wd"),
        calendar.days_in_month("t").alias("days"),
    ).collect()
    assert [tuple(r) for r in got] == [("Ene", 0, 1, 31), ("Dic", 23, 1, 31), ("Mar", 2, 7, 31)]
    assert spark.range(1).select(calendar.month_label(F.lit(13)).alias("m")).first()["m"] is None


def test_pct_deviation_and_distance(spark):
    row = spark.createDataFrame([(300, 600.0, 0.0)], "x int, base double, zero double").select(
        measures.pct_deviation("x", "base").alias("p"),
        measures.pct_deviation("x", "zero").alias("z"),
        measures.haversine_km(F.lit(44.0), F.lit(-79.0), F.lit(44.0), F.lit(-78.0)).alias("d"),
        measures.speed_kmh(F.lit(10.0), F.lit(0)).alias("s0"),
        measures.speed_kmh(F.lit(10.0), F.lit(1800)).alias("s"),
    ).first()
    assert row["p"] == -50.0 and row["z"] is None
    expected = 2 * 6371.0 * math.asin(math.cos(math.radians(44.0)) * math.sin(math.radians(0.5)))
    assert abs(row["d"] - expected) < 1e-9
    assert row["s0"] is None and abs(row["s"] - 20.0) < 1e-12


def test_normalize_name_ignores_case_accents_and_spacing(spark):
    # Made-up station names for the test.
    names = ["Rue Thérolle / Harbour St", "rue therolle  /  harbour st ", "RUE THEROLLE / HARBOUR ST", None]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = [r["k"] for r in df.select(normalize_name("n").alias("k")).collect()]
    assert got[:3] == ["rue therolle / harbour st"] * 3 and got[3] is None
