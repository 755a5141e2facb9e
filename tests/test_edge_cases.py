"""The yearly job on small hand-written extracts with exact expected results.

The CSV rows below are made up for the test: padded and unpadded dates, a quoted
comma, missing values, a daylight-saving-gap start, an all-NULL station group,
malformed and empty starts and an exact duplicate crossing the year end.
"""

from pathlib import Path

import pytest
from pyspark.sql import types as T

from ridelens.operators import calendar, demand, ingest, peers
from ridelens.sources.csv_extracts import csv_scan, read_csv_extracts

HEADER = "trip_id,trip_duration_seconds,from_station_id,trip_start_time,tag,trip_stop_time"
FILES = {
    "q1.csv": [
        "1,300,7000,1/1/2018 0:05,a,1/1/2018 0:10",
        '2,600,7000,01/15/2018 00:30,"b, quoted",01/15/2018 00:40',
        "3,900,7000,1/31/2018 0:59,a,1/31/2018 1:14",
        "4,,7000,1/20/2018 0:10,a,",
        "5,1200,7001,3/31/2018 23:50,a,4/1/2018 0:10",
        "6,600,7001,3/11/2018 2:30,a,3/11/2018 2:40",
    ],
    "q2.csv": [
        "7,0,7002,4/2/2018 8:00,a,4/2/2018 8:00",
        "8,240,7002,not a date,a,4/2/2018 8:04",
        "9,240,7002,,a,4/2/2018 8:04",
    ],
    "q3.csv": [
        "10,120,,8/5/2018 17:00,a,8/5/2018 17:02",
        "11,360,,8/6/2018 17:30,a,8/6/2018 17:36",
    ],
    "q4.csv": [
        "12,480,7000,12/31/2018 23:59,a,1/1/2019 0:07",
        "12,480,7000,12/31/2018 23:59,a,1/1/2019 0:07",
    ],
}
SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.IntegerType()),
        T.StructField("trip_duration_seconds", T.IntegerType()),
        T.StructField("from_station_id", T.IntegerType()),
        T.StructField("trip_start_time", T.StringType()),
        T.StructField("tag", T.StringType()),
        T.StructField("trip_stop_time", T.StringType()),
    ]
)
EXPECTED_PEERS = [
    (1, 600.0, 300, 900, -50.0),
    (2, 600.0, 300, 900, 0.0),
    (3, 600.0, 300, 900, 50.0),
    (4, 600.0, 300, 900, None),
    (5, 1200.0, 1200, 1200, 0.0),
    (6, 600.0, 600, 600, 0.0),
    (7, 0.0, 0, 0, None),
    (10, 240.0, 120, 360, -50.0),
    (11, 240.0, 120, 360, 50.0),
    (12, 480.0, 480, 480, 0.0),
    (12, 480.0, 480, 480, 0.0),
]


@pytest.fixture()
def extract_paths(scratch):
    paths = []
    for name, rows in FILES.items():
        p = Path(scratch) / name
        p.write_text("\n".join([HEADER, *rows]) + "\n")
        paths.append(str(p))
    return paths


@pytest.fixture()
def enriched(spark, extract_paths):
    raw = read_csv_extracts(spark, extract_paths, schema=SCHEMA)
    return calendar.enrich_calendar(ingest.load_ride_extracts(raw))


def test_union_of_separate_reads_keeps_every_row(spark, extract_paths):
    parts = [csv_scan(spark, p) for p in extract_paths]
    assert ingest.union_all(*parts).count() == 13


def test_one_scan_infers_integer_station(spark, extract_paths):
    df = csv_scan(spark, extract_paths)
    assert dict(df.dtypes)["from_station_id"] == "int"
    assert df.count() == 13


def test_parsed_time_columns_keep_their_positions(spark, extract_paths):
    typed = ingest.load_ride_extracts(read_csv_extracts(spark, extract_paths, schema=SCHEMA))
    assert typed.dtypes[3] == ("trip_start_time", "timestamp")
    assert typed.dtypes[5] == ("trip_stop_time", "timestamp")


def test_enriched_rows(enriched):
    ids = sorted(r["trip_id"] for r in enriched.collect())
    assert ids == [1, 2, 3, 4, 5, 6, 7, 10, 11, 12, 12]


def test_monthly_counts_in_label_order(enriched):
    got = [(r["Mes"], r["count"]) for r in demand.monthly_counts(enriched).collect()]
    assert got == [("Abr", 1), ("Ago", 2), ("Dic", 2), ("Ene", 4), ("Mar", 2)]


def test_hour_month_matrix(enriched):
    m = demand.hour_month_matrix(enriched)
    assert m.columns == ["hora", "Ene", "Feb", "Mar", "Abr", "May", "Jun", "Jul", "Ago", "Sep", "Oct", "Nov", "Dic"]
    rows = {r["hora"]: r.asDict() for r in m.collect()}
    assert [r["hora"] for r in m.collect()] == [0, 2, 8, 17, 23]
    filled = {(h, k): v for h, r in rows.items() for k, v in r.items() if k != "hora" and v is not None}
    assert filled == {(0, "Ene"): 4, (2, "Mar"): 1, (8, "Abr"): 1, (17, "Ago"): 2, (23, "Mar"): 1, (23, "Dic"): 2}


def test_peer_statistics(enriched):
    got = sorted(
        (r["trip_id"], r["dur_media"], r["dur_min"], r["dur_max"], r["diff_dur_porc"])
        for r in peers.peer_duration_stats(enriched).collect()
    )
    assert got == EXPECTED_PEERS


def test_lookup_filters_after_the_statistics(enriched):
    rows = peers.trip_lookup(enriched, 2).collect()
    assert len(rows) == 1
    assert (rows[0]["dur_media"], rows[0]["dur_min"], rows[0]["dur_max"]) == (600.0, 300, 900)
    assert peers.trip_lookup(enriched, 999).count() == 0


def test_lookup_of_a_null_station_group(enriched):
    row = peers.trip_lookup(enriched, 10).collect()[0]
    assert (row["dur_media"], row["dur_min"], row["dur_max"], row["diff_dur_porc"]) == (240.0, 120, 360, -50.0)


def test_peer_statistics_without_broadcast(enriched):
    got = sorted(
        (r["trip_id"], r["dur_media"], r["dur_min"], r["dur_max"], r["diff_dur_porc"])
        for r in peers.peer_duration_stats(enriched, broadcast_limit_rows=0).collect()
    )
    assert got == EXPECTED_PEERS
