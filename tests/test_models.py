"""Learning jobs against their acceptance bars and basic laws."""

from pyspark.sql import functions as F

from ridelens.operators import models
from ridelens.plans import models as model_jobs
from ridelens.plans import quality
from ridelens.session import latest_run


def test_duration_model_beats_station_hour_mean(spark, odd_dir, scratch):
    pred = model_jobs.train_duration_model(spark, odd_dir, scratch)
    clean = quality.clean_trip_rows(spark, odd_dir)
    train, test = models.split_by_start_month(clean)
    assert pred.count() == test.count()
    base = models.baseline_station_hour_mean(train, test)
    ev = (
        test.select("trip_id", "trip_duration_seconds")
        .join(pred, "trip_id")
        .join(base, "trip_id")
        .where(F.col("trip_duration_seconds").between(60, 86399))
    )
    d = F.col("trip_duration_seconds")
    row = ev.agg(
        F.avg(F.abs(F.col("predicted_duration") - d)).alias("mae"), F.avg(F.abs(F.col("baseline") - d)).alias("base")
    ).first()
    assert row["mae"] < row["base"]


def test_rider_classifier_beats_constant_share(spark, odd_dir, scratch):
    scored = model_jobs.train_rider_model(spark, odd_dir, scratch)
    train, test = models.split_by_start_month(model_jobs.labelled_trips(spark, odd_dir))
    assert scored.count() == test.count()
    share = train.agg(F.avg((F.col("user_type") == models.CASUAL).cast("double"))).first()[0]
    y = (F.col("user_type") == models.CASUAL).cast("double")
    ev = test.select("trip_id", "user_type").join(scored, "trip_id")
    row = ev.agg(
        F.avg(models.cross_entropy(F.col("p_casual"), y)).alias("ll"),
        F.avg(models.cross_entropy(F.lit(share), y)).alias("base"),
        F.min("p_casual").alias("lo"),
        F.max("p_casual").alias("hi"),
    ).first()
    assert row["ll"] < row["base"]
    assert 0.0 <= row["lo"] <= row["hi"] <= 1.0
    bad = scored.where(
        (F.col("p_casual") >= 0.5) != (F.col("predicted_user_type") == models.CASUAL)
    ).count()
    assert bad == 0


def test_zones_cover_active_stations(spark, small_dir):
    zones = model_jobs.station_location_clusters(spark, small_dir, k=5)
    rows = zones.collect()
    assert len({r["station_id"] for r in rows}) == len(rows)
    assert {r["zone"] for r in rows} <= set(range(5))


def test_forecast_covers_every_station_hour_of_next_day(spark, small_dir):
    fc = model_jobs.station_demand_forecast(spark, small_dir)
    n_stations = spark.read.parquet(f"{small_dir}/stations.parquet").count()
    assert fc.count() == 24 * n_stations
    assert fc.where(F.col("forecast_departures") < 0).count() == 0


def test_anomaly_scores_one_row_per_clean_trip(spark, small_dir):
    scores = model_jobs.duration_anomaly_scores(spark, small_dir)
    clean = quality.clean_trip_rows(spark, small_dir)
    assert scores.count() == clean.count()
    flagged_bad = scores.where(
        (F.col("trip_duration_seconds") <= 0) & ~F.col("is_anomaly")
    ).count()
    assert flagged_bad == 0


def test_duration_training_takes_trips_alike_as_one_weighted_row(spark, small_dir, scratch, monkeypatch):
    seen, fit = [], models.Pipeline.fit
    monkeypatch.setattr(models.Pipeline, "fit", lambda self, rows: seen.append(rows) or fit(self, rows))
    model_jobs.train_duration_model(spark, small_dir, scratch)
    train, _ = models.split_by_start_month(spark.read.parquet(f"{latest_run(spark, scratch)}/trips"))
    timed = train.where("trip_duration_seconds is not null")
    assert seen[0].count() < timed.count() == seen[0].agg(F.sum("trips")).first()[0]


def test_rider_training_deduplicates_trips_once(spark, small_dir, scratch):
    model_jobs.train_rider_model(spark, small_dir, scratch)
    kept = spark.read.parquet(f"{latest_run(spark, scratch)}/trips")
    assert kept.count() == model_jobs.labelled_trips(spark, small_dir).count()
