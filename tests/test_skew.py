"""Results stay whole and exact when one key holds a third of all rows.

The rows are made up for the test: a third of the trips leave one station in
one month and hour, and one trip id is delivered many times with revisions.
"""

import random
from collections import defaultdict
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from ridelens.operators import calendar, cleaning, peers


def _rows(n=3000, seed=5):
    rnd = random.Random(seed)
    base = datetime(2018, 7, 1, 8, 0)
    rows = []
    for i in range(n):
        hot = i % 3 == 0
        station = 7033 if hot else rnd.choice([7001, 7002, 7003, None])
        start = base + (timedelta(minutes=rnd.randint(0, 59)) if hot else timedelta(hours=rnd.randint(0, 2000)))
        duration = None if i % 97 == 0 else rnd.randint(-5, 4000)
        trip = 1 if i % 3 == 1 else 1000 + i  # trip 1 is delivered about n/3 times
        received = datetime(2018, 10, 1) + timedelta(seconds=i % 50)
        rows.append((trip, duration, station, start, f"f_q{1 + i % 4}_000.csv", received))
    return rows


SCHEMA = "trip_id bigint, trip_duration_seconds int, from_station_id int, trip_start_time timestamp, source_file string, received_at timestamp"


def test_peer_stats_exact_under_a_hot_group(spark):
    rows = _rows()
    df = calendar.enrich_calendar(spark.createDataFrame(rows, SCHEMA).repartition(6))
    groups = defaultdict(list)
    for t, d, s, ts, _, _ in rows:
        groups[(s, ts.month, ts.hour)].append(d)
    for limit in (1_000_000, 0):
        got = peers.peer_duration_stats(df, broadcast_limit_rows=limit).collect()
        assert len(got) == len(rows)
        for r in got:
            vals = [v for v in groups[(r["from_station_id"], r["trip_start_time"].month, r["Hora"])] if v is not None]
            if vals:
                assert abs(r["dur_media"] - sum(vals) / len(vals)) < 1e-9
                assert (r["dur_min"], r["dur_max"]) == (min(vals), max(vals))
            else:
                assert r["dur_media"] is None


def test_dedup_of_a_trip_delivered_a_third_of_the_time(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, SCHEMA).repartition(6)
    clean = cleaning.latest_version(df)
    assert clean.count() == len({r[0] for r in rows})
    hot = clean.where(F.col("trip_id") == 1).first()
    latest = max((r for r in rows if r[0] == 1), key=lambda r: (r[5], r[4]))
    assert (hot["received_at"], hot["source_file"]) == (latest[5], latest[4])
