"""Stock changes and truck moves on small made-up trips and counts."""

import datetime as dt

from pyspark.sql import functions as F

from ridelens.operators import balance
from ridelens.plans import balance as plans


def _trips(spark, *rows):
    df = spark.createDataFrame(rows, "from_station_id int, start string, to_station_id int, stop string")
    return df.select("from_station_id", "to_station_id", F.to_timestamp("start").alias("trip_start_time"), F.to_timestamp("stop").alias("trip_stop_time"))


def _day(n):
    return dt.date(2018, 5, n)


def test_movements_of_one_minute_count_at_once(spark):
    trips = _trips(
        spark,
        (1, "2018-05-01 08:00:10", 1, "2018-05-01 08:00:50"),  # out and back within a minute
        (1, "2018-05-01 09:00:00", 2, "2018-05-02 00:00:00"),
        (1, "2018-05-01 09:05:00", None, "2018-05-01 09:30:00"),
        (None, "2018-05-01 09:00:00", 1, "2018-05-01 10:00:00"),
        (2, "2018-05-01 11:00:00", 1, None),
    )
    days = {(r.station_id, r.flow_date): tuple(r)[2:] for r in balance.daily_stock_changes(trips).collect()}
    assert days == {(1, _day(1)): (3, 2, -1, -2, 0), (2, _day(1)): (1, 0, -1, -1, 0), (2, _day(2)): (0, 1, 1, 0, 1)}


def test_the_days_net_change_lies_within_its_extremes(spark, odd_dir):
    report = plans.station_rebalancing_report(spark, odd_dir)
    assert report.where("not (lowest_change <= net and net <= highest_change)").isEmpty()
    assert report.where("runs_empty is null and opening_bikes is not null").isEmpty()
    assert report.where("overfills is null and opening_bikes is not null and capacity is not null").isEmpty()


def test_trucks_explain_what_trips_do_not(spark):
    trips = _trips(spark, (1, "2018-05-01 08:00:00", 2, "2018-05-01 09:00:00"), (1, "2018-05-01 08:00:00", 1, "2018-05-02 09:00:00"))
    counts = [
        (1, 1, _day(1), 10), (2, 1, _day(2), 3), (3, 1, _day(2), 5), (3, 1, _day(2), 5), (4, 1, _day(2), None),  # recounted
        (5, 1, _day(3), 6), (6, 1, _day(5), 6), (7, 1, _day(6), 9), (8, 3, _day(1), 4), (9, 3, _day(2), None), (10, 3, _day(3), 4),
    ]
    table = spark.createDataFrame(counts, "count_id long, station_id int, count_date date, bikes int")
    moves = sorted(tuple(r)[:2] + tuple(r)[2:] for r in balance.truck_moves(trips, table).collect())
    assert moves == [(1, _day(1), 10, 5, -2, -3), (1, _day(2), 5, 6, 1, 0), (1, _day(5), 6, 9, 0, 3)]


def test_silence_is_judged_by_the_network(spark):
    busy = [(1, f"2018-05-0{d} 08:{m:02d}:00", None, None) for d in (1, 2, 3) for m in range(60)]
    quiet = [(2, "2018-05-01 08:30:00", None, None)] * 10 + [(2, "2018-05-03 08:30:00", None, None)] * 10
    found = balance.silent_periods(_trips(spark, *busy, *quiet), threshold=5).collect()
    assert [(r.station_id, r.silent_from.day, r.silent_to.day, r.network_movements) for r in found] == [(2, 1, 3, 119)]
    assert found[0].expected_movements == 119 * 20 / 200
    assert balance.silent_periods(_trips(spark, *busy).limit(0)).count() == 0
