"""Checks that pass and fail, and inputs at the edge of what the readers accept."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridelens.functions.text import strip_spaces
from ridelens.functions.times import parse_time
from ridelens.operators import cleaning, ingest
from ridelens.operators.checks import level_totals, reconcile_counts, reconcile_totals, reconcile_values
from ridelens.operators.cleaning import file_quarter
from ridelens.operators.models import next_day_forecast
from ridelens.operators.network import pagerank
from ridelens.operators.stations import recover_ids
from ridelens.plans import blocks, estimates, yearly
from ridelens.sources.csv_extracts import csv_scan
from ridelens.sources.tables import RAW_RIDES_SCHEMA, read_table


def test_times_need_the_right_number_of_digits(spark):
    texts = ["1/3/2018 8:55", "01/03/2018 08:55", "001/3/2018 8:55", "1/3/2018 008:55", "1/3/-2018 8:55", "1/3/2018 8:5", "1/3/2018 8:55\n", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", parse_time("t").isNotNull().alias("ok"))
    assert [r.ok for r in rows.orderBy("i").collect()] == [True, True] + [False] * 6


def test_counts_match_any_accepted_total(spark):
    counts = spark.createDataFrame([("a", 5), ("b", 7), ("c", 1), ("d", 9), ("more", 1)], "k string, count long")
    expected = [("a", (5,)), ("b", (6, 7)), ("c", (2,)), ("d", (8,)), ("none", (1,))]
    got = {r.k: r.ok for r in reconcile_counts(spark, counts, "k", expected).collect()}
    assert got == {"a": True, "b": True, "c": False, "d": False, "more": False, "none": False}


def test_values_match_within_the_tolerance(spark):
    rows = spark.createDataFrame([(1, 2.0, 3.0), (2, 2.0, None)], "id long, x double, y double")
    expected = [(1, "x", 2.0005), (1, "y", 3.1), (2, "x", 1.9), (2, "y", 0.0), (3, "x", 2.0)]
    got = {(r.id, r.measure): r.ok for r in reconcile_values(spark, rows, ["id"], ["x", "y"], expected, 0.001).collect()}
    assert got == {(1, "x"): True, (1, "y"): False, (2, "x"): False, (2, "y"): False, (3, "x"): False}


def test_filter_by_predicate_finds_a_trip_that_exists(spark, small_dir):
    known = spark.read.parquet(f"{small_dir}/rides.parquet").agg(F.min("trip_id")).first()[0]
    rows = blocks.filter_expr(spark, small_dir, f"trip_id = {known}").collect()
    assert rows and {r.trip_id for r in rows} == {known}


def test_doubled_quotes_and_names_without_a_quarter(spark, scratch):
    with open(f"{scratch}/stations.csv", "w") as file:
        file.write('name,docks\n"Bay ""Old"", East",7\n')
    assert [tuple(r) for r in csv_scan(spark, f"{scratch}/stations.csv").collect()] == [('Bay "Old", East', 7)]
    names = spark.createDataFrame([("rides_q3_1.csv", "\t Bay \n"), ("rides.csv", None)], "f string, n string")
    assert [tuple(r) for r in names.select(file_quarter("f"), strip_spaces(F.col("n"))).collect()] == [(3, "Bay"), (None, None)]


def test_forecast_follows_the_last_departure(spark):
    start = dt.datetime(2018, 6, 4)
    hours = [(1, start + dt.timedelta(hours=h), (4 if (start + dt.timedelta(hours=h)).weekday() == 6 else 2) if h < 27 * 24 else 0) for h in range(60 * 24)]
    series = spark.createDataFrame(hours, "station_id int, hour_start timestamp, departures long")
    got = next_day_forecast(series).collect()  # the last departure is on Saturday 30 June
    assert {r.hour_start.date() for r in got} == {dt.date(2018, 7, 1)} and len(got) == 24
    assert all(abs(r.forecast_departures - 4) < 1.1 and r.forecast_departures > 2.9 for r in got)
    assert next_day_forecast(series.where("departures = 0")).count() == 0


def test_network_without_links_and_without_convergence(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 1.0), (1, 3, 2.0)], "src int, dst int, w double")
    assert pagerank(edges.limit(0)).count() == 0
    with pytest.raises(RuntimeError):
        pagerank(edges, max_iter=10)


def test_totals_pass_fail_or_are_missing_at_every_level(spark):
    rows = [("Ene", 1), ("Ene", 1), ("Ene", 2), ("Feb", 1), (None, None)]
    totals = level_totals(spark.createDataFrame(rows, "Mes string, Hora int"), ["Mes", "Hora"])
    expected = [(None, None, [4, 5]), ("Ene", None, [3]), ("Ene", 1, [1]), ("Feb", None, []), ("Mar", None, [1]), ("Mar", 4, None)]
    table = spark.createDataFrame(expected, "Mes string, Hora int, accepted array<long>")
    report = {(r.Mes, r.Hora): (r.actual, r.accepted, r.ok) for r in reconcile_totals(totals, table, ["Mes", "Hora"]).collect()}
    assert report == {
        (None, None): (5, [4, 5], True), ("Ene", None): (3, [3], True), ("Ene", 1): (2, [1], False), ("Ene", 2): (1, None, False),
        ("Feb", None): (1, [], False), ("Feb", 1): (1, None, False), ("Mar", None): (None, [1], False), ("Mar", 4): (None, None, False),
    }
    none = spark.createDataFrame([], "Mes string, Hora int")
    assert [tuple(r) for r in level_totals(none, ["Mes", "Hora"]).collect()] == [(None, None, 0)]


def test_ids_are_recovered_from_names_that_one_station_bore(spark):
    versions = spark.createDataFrame(
        [(1, "King St"), (1, "Queen  Stréet"), (2, "Bay"), (3, "bay "), (4, " "), (5, None)], "station_id int, station_name string"
    )
    names = ["queen street", "KING ST ", "Bay", " ", None, "Elm", ""]
    rows = [(i, None, n, 9, "King St") for i, n in enumerate(names)] + [(7, 8, "King St", None, "king st")]
    trips = spark.createDataFrame(rows, "trip_id int, from_station_id int, from_station_name string, to_station_id int, to_station_name string")
    got = {r.trip_id: (r.from_station_id, r.from_recovered, r.to_station_id, r.to_recovered) for r in recover_ids(trips, versions).collect()}
    unknown = (None, False, 9, False)
    assert got == {0: (1, True, 9, False), 1: (1, True, 9, False), **dict.fromkeys(range(2, 7), unknown), 7: (8, False, 1, True)}


def test_counts_matrix_and_peers_share_the_enriched_table(spark, small_dir, odd_dir, scratch):
    yearly.write_enriched(spark, odd_dir, scratch)
    kept = yearly.write_enriched(spark, small_dir, scratch)
    for job in (yearly.monthly_counts, yearly.hour_month_matrix, yearly.peer_duration_stats):
        shared, fresh = job(spark, f"{scratch}/no-such-data", enriched_dir=scratch), job(spark, small_dir)
        assert set(shared.inputFiles()) >= set(kept.inputFiles())
        assert shared.exceptAll(fresh).count() == 0 and fresh.exceptAll(shared).count() == 0


def test_later_deliveries_of_station_changes_lose_no_earlier_ones(spark, small_dir, scratch):
    from ridelens.plans import stations

    changes = spark.read.parquet(f"{small_dir}/station_updates.parquet")
    for i, part in enumerate(("update_id % 2 = 0", "update_id % 2 = 1", "update_id % 3 = 0")):
        changes.where(part).write.parquet(f"{scratch}/{i}/station_updates.parquet")
        spark.read.parquet(f"{small_dir}/stations.parquet").write.parquet(f"{scratch}/{i}/stations.parquet")
        dimension = stations.write_station_dimension(spark, f"{scratch}/{i}", f"{scratch}/dimension")
    whole = stations.current_station_dimension(spark, small_dir)
    assert dimension.exceptAll(whole).count() == 0 and whole.exceptAll(dimension).count() == 0


def _delivered(spark, folder):
    """A rides table of made-up rows: trips delivered once, again, revised, without an id or without a start."""
    at = dt.datetime(2018, 4, 13, 6)
    row = lambda i, seconds, start, quarter, late=0: (
        i, seconds, 7001, start, "A", start, 7002, "B", None, f"rides_q{quarter}_000.csv", at + dt.timedelta(seconds=late)
    )
    rows = [row(i, 60 * i, "1/5/2018 8:07", 1) for i in range(20)]
    rows += [row(3, 180, "1/5/2018 8:07", 1), row(4, 7, "1/5/2018 8:09", 2, 5), row(5, 8, "n/a", 2, 5), row(30, 9, "", 2)]
    rows += [row(None, 1, "4/5/2018 8:07", 2), row(None, 2, "4/5/2018 8:07", 2, 9)]
    rows += [(40, None, None, "7/5/2018 8:07", None, None, None, None, None, "other.csv", at)]
    spark.createDataFrame(rows, RAW_RIDES_SCHEMA).write.parquet(f"{folder}/rides.parquet")
    return read_table(spark, folder, "rides")


def test_only_rows_of_repeated_trips_are_deduplicated(spark, scratch):
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d"), (None, "e"), (3, "f")], "trip_id long, v string")
    once, several = cleaning.split_repeated(rows)
    assert sorted(r.v for r in once.collect()) == ["a", "f"] and sorted(r.v for r in several.collect()) == ["b", "c", "d", "e"]
    once, several = cleaning.split_repeated(rows, limit_keys=1)
    assert (once.count(), several.count()) == (0, 6)
    raw = _delivered(spark, scratch)
    got, expected = cleaning.clean_delivered_trips(raw), cleaning.clean_trips(ingest.load_ride_extracts(raw))
    assert got.columns == expected.columns
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_a_sample_is_drawn_before_its_trips_are_deduplicated(spark, scratch):
    _delivered(spark, scratch)
    plan = estimates.stratified_month_sample(spark, scratch)._jdf.queryExecution().optimizedPlan().toString()
    assert "xxhash64" in plan and plan.index("xxhash64") > plan.index("Aggregate")


def test_quarters_are_stacked_without_sorting_the_rows(spark, scratch, monkeypatch):
    from pyspark.sql import DataFrameWriter

    monkeypatch.delattr(DataFrameWriter, "partitionBy")  # dealing rows out to folders sorts them first
    raw = _delivered(spark, scratch)
    got = blocks.union_all(spark, scratch)
    assert got.exceptAll(raw).count() == 0 and raw.exceptAll(got).count() == 0
