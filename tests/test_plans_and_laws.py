"""Plan shapes the jobs rely on for scale, and laws their results obey."""

from pyspark.sql import functions as F

from ridelens.operators import calendar, demand, ingest, peers
from ridelens.plans import quality, trips, yearly
from ridelens.sources.tables import read_rides


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_peer_stats_stream_the_trips_through_a_broadcast_join(spark, small_dir):
    plan = _plan(yearly.peer_duration_stats(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "Window" not in plan


def test_building_the_matrix_starts_no_job(spark, small_dir):
    sc = spark.sparkContext
    sc.setJobGroup("matrix-build", "plan only")
    try:
        yearly.hour_month_matrix(spark, small_dir)
        assert list(sc.statusTracker().getJobIdsForGroup("matrix-build")) == []
    finally:
        sc.setJobGroup("other", "")


def test_scans_read_only_the_columns_they_use(spark, small_dir):
    plan = _plan(yearly.monthly_counts(spark, small_dir))
    assert "ReadSchema: struct<trip_start_time:string>" in plan


def test_lookup_pushes_the_trip_id_to_the_scan(spark, small_dir):
    typed = ingest.load_ride_extracts(read_rides(spark, small_dir))
    enriched = calendar.enrich_calendar(typed)
    plan = _plan(peers.trip_lookup(enriched, 2383002))
    assert "PushedFilters: [IsNotNull(trip_id), In(trip_id, [2383002])]" in plan or "EqualTo(trip_id,2383002)" in plan


def test_counts_matrix_and_peer_rows_agree(spark, odd_dir):
    enriched = yearly.enriched_trips(spark, odd_dir)
    n = enriched.count()
    months = demand.monthly_counts(enriched).agg(F.sum("count")).first()[0]
    matrix = demand.hour_month_matrix(enriched)
    cells = matrix.select(sum(F.coalesce(F.col(c), F.lit(0)) for c in matrix.columns[1:]).alias("s")).agg(F.sum("s")).first()[0]
    stats = peers.peer_duration_stats(enriched)
    assert months == cells == stats.count() == n
    assert stats.where((F.col("dur_min") > F.col("dur_media")) | (F.col("dur_media") > F.col("dur_max"))).count() == 0


def test_repartitioning_changes_no_result(spark, odd_dir):
    enriched = yearly.enriched_trips(spark, odd_dir)
    a = peers.peer_duration_stats(enriched)
    b = peers.peer_duration_stats(enriched.repartition(7, "trip_id"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_clean_table_has_one_row_per_trip(spark, odd_dir):
    clean = quality.clean_trip_rows(spark, odd_dir)
    assert clean.count() == clean.select("trip_id").distinct().count()


def test_flow_and_histogram_laws(spark, odd_dir):
    clean = quality.clean_trip_rows(spark, odd_dir)
    n = clean.count()
    assert trips.duration_histogram(spark, odd_dir).agg(F.sum("trips")).first()[0] == n
    flow = trips.station_daily_flow(spark, odd_dir)
    deps = clean.where(F.col("from_station_id").isNotNull()).count()
    assert flow.agg(F.sum("departures")).first()[0] == deps
    assert flow.where(F.col("net") != F.col("arrivals") - F.col("departures")).count() == 0


def test_pivot_columns_follow_the_data(spark, small_dir):
    from ridelens.plans import blocks

    piv = blocks.pivot_count(spark, small_dir)
    enriched = yearly.enriched_trips(spark, small_dir)
    quarters = F.concat(F.lit("q"), F.regexp_extract("source_file", r"_q(\d)", 1))
    files = sorted(r["q"] for r in enriched.select(quarters.alias("q")).distinct().collect())
    assert piv.columns == ["Mes", *files]
    cells = piv.select(sum(F.coalesce(F.col(c), F.lit(0)) for c in files).alias("s")).agg(F.sum("s")).first()[0]
    assert cells == enriched.count()
    assert piv.where(sum(F.col(c).isNotNull().cast("int") for c in files) == 0).count() == 0


def test_rerunning_the_year_report_replaces_the_current_run(spark, small_dir, scratch):
    from ridelens.session import latest_run

    first = yearly.run_year_report(spark, small_dir, scratch)
    first_run = latest_run(spark, scratch)
    second = yearly.run_year_report(spark, small_dir, scratch)
    second_run = latest_run(spark, scratch)
    assert second_run != first_run
    assert first.exceptAll(second).count() == 0 and second.exceptAll(first).count() == 0
    months = spark.read.parquet(f"{second_run}/monthly_counts").agg(F.sum("count")).first()[0]
    assert months == second.count() == spark.read.parquet(f"{second_run}/trips").where(
        F.col("trip_start_time").isNotNull()
    ).count()


def test_as_of_names_join_broadcasts_the_versions(spark, small_dir):
    from ridelens.plans import stations

    plan = _plan(stations.trips_with_station_as_of(spark, small_dir))
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan and "CartesianProduct" not in plan


def test_results_do_not_depend_on_ansi_mode(spark, odd_dir):
    key = "spark.sql.ansi.enabled"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "true")
        strict = yearly.peer_duration_stats(spark, odd_dir).toPandas()
        spark.conf.set(key, "false")
        lenient = yearly.peer_duration_stats(spark, odd_dir).toPandas()
    finally:
        spark.conf.set(key, before)
    cols = list(strict.columns)
    a = strict.sort_values(cols, na_position="first").reset_index(drop=True)
    b = lenient.sort_values(cols, na_position="first").reset_index(drop=True)
    assert a.equals(b)
