"""Jobs that learn from trips: duration and rider-type models, station zones,
next-day demand and duration anomalies. Trained models are saved under the
job's work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.operators import activity, models
from ridelens.operators import stations as station_ops
from ridelens.plans.quality import clean_trip_rows
from ridelens.session import commit_run, start_run, use_utc, work_dir
from ridelens.sources.tables import read_station_updates, read_stations

# Columns of the clean trips the duration and rider models read.
START_FEATURES = ["from_station_id", "trip_start_time", "user_type", "trip_duration_seconds"]


def _written(trips: DataFrame, path: str) -> DataFrame:
    """The trips written once and read back: training passes over them many times, and none should deduplicate again."""
    trips.write.parquet(path)
    return trips.sparkSession.read.parquet(path)


def train_duration_model(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Train on trips starting January-September, save the model and its station
    encoding as a new run under ``model_dir``, and return predictions for October-December."""
    out = start_run(model_dir, "model")
    clean = _written(clean_trip_rows(spark, data_dir, START_FEATURES), f"{out}/trips")
    train, test = models.split_by_start_month(clean)
    model, encoding = models.fit_duration_model(train)
    model.write().save(f"{out}/model")
    encoding.write.parquet(f"{out}/encoding")
    commit_run(spark, model_dir, out)
    return models.predict_durations(model, spark.read.parquet(f"{out}/encoding"), test)


def duration_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_duration_model(spark, data_dir, work_dir(spark, "duration_prediction"))


def labelled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = clean_trip_rows(spark, data_dir, [*START_FEATURES, "to_station_id"])
    return rows.where(F.col("user_type").isin(models.ANNUAL, models.CASUAL))


def train_rider_model(spark: SparkSession, data_dir: str, model_dir: str) -> DataFrame:
    """Train the casual-rider classifier on January-September, save it, score October-December."""
    out = start_run(model_dir, "model")
    train, test = models.split_by_start_month(_written(labelled_trips(spark, data_dir), f"{out}/trips"))
    model = models.fit_rider_model(train)
    model.write().save(f"{out}/model")
    commit_run(spark, model_dir, out)
    return models.score_riders(model, test)


def user_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_rider_model(spark, data_dir, work_dir(spark, "user_type_classifier"))


def station_location_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """Service zones: k-means over the current positions of stations that are not retired."""
    use_utc(spark)
    dim = station_ops.current_dimension(read_stations(spark, data_dir), read_station_updates(spark, data_dir))
    zones, model = models.station_zones(dim.where(F.col("status") != F.lit("retired")), k=k)
    model.write().save(f"{work_dir(spark, 'station_location_clusters')}/model")
    return zones


def station_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day hourly departures per listed station from its dense hourly series."""
    trips = clean_trip_rows(spark, data_dir, ["from_station_id", "trip_start_time"])
    series = activity.station_hourly_series(trips, read_stations(spark, data_dir))
    return models.next_day_forecast(series)


def duration_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.duration_anomalies(clean_trip_rows(spark, data_dir, START_FEATURES))
