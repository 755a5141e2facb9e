"""Learning from trips with Spark MLlib: duration, rider type, station zones, demand, anomalies.

Training data are assembled with DataFrame operations (calendar features,
per-station encodings built by aggregates and measured joins) and the models
are MLlib estimators, trained on the cluster. Only features known when a trip
starts are used to predict its duration.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelens.functions.calendar import iso_weekday
from ridelens.operators.joins import attach, measured

CASUAL = "Casual Member"
ANNUAL = "Annual Member"


def start_features(trips: DataFrame) -> DataFrame:
    """Calendar and rider features known at the start of a trip."""
    ts = F.col("trip_start_time")
    return trips.withColumns(
        {
            "f_hour": F.hour(ts).cast("double"),
            "f_weekday": iso_weekday(ts).cast("double"),
            "f_weekend": (iso_weekday(ts) >= 6).cast("double"),
            "f_casual": F.coalesce((F.col("user_type") == F.lit(CASUAL)).cast("double"), F.lit(0.0)),
            "f_user_known": F.col("user_type").isNotNull().cast("double"),
            "f_station": F.coalesce(F.col("from_station_id"), F.lit(-1)).cast("string"),
        }
    )


def split_by_start_month(trips: DataFrame, last_training_month: int = 9) -> tuple[DataFrame, DataFrame]:
    m = F.month("trip_start_time")
    return trips.where(m <= last_training_month), trips.where(m > last_training_month)


# --- trip duration ---------------------------------------------------------------------------


def station_duration_encoding(train: DataFrame) -> DataFrame:
    """Per origin station and hour: the training median of log duration and its support."""
    logd = _log_duration()
    return train.groupBy("f_station", "f_hour").agg(
        F.percentile_approx(logd, 0.5, 1000).alias("enc_station_hour"),
        F.count(F.lit(1)).cast("double").alias("enc_support"),
    )


def _log_duration() -> Column:
    """Log of the duration, which extremes hardly move; zero and negative durations count as one second."""
    return F.log(F.greatest(F.col("trip_duration_seconds"), F.lit(1)).cast("double"))


def fit_duration_model(train: DataFrame, seed: int = 7) -> tuple[PipelineModel, DataFrame]:
    """Gradient-boosted trees on log duration; returns the model and the station encoding it needs.

    Trained on every trip that has a duration. All features follow from the
    station, hour, weekday and rider type, so trips alike in these count as one
    row with their mean log duration and their number as its weight: trees split
    on squared error, which differs from that over single trips by a constant
    only, and training no longer grows with the trips. The log target
    makes the prediction a typical (median-like) duration rather than a mean
    dragged up by bikes kept for days, which is what an absolute-error target
    rewards.
    """
    rows = start_features(train).where("trip_duration_seconds is not null")
    enc, _ = measured(station_duration_encoding(rows))
    station_enc, _ = measured(
        rows.groupBy("f_station").agg(F.percentile_approx(_log_duration(), 0.5, 1000).alias("enc_station"))
    )
    alike = rows.groupBy("f_station", "f_hour", "f_weekday", "f_weekend", "f_casual", "f_user_known").agg(
        F.avg(_log_duration()).alias("label"), F.count("*").cast("double").alias("trips")
    )
    data = _encode(alike, enc, station_enc)
    assembler = VectorAssembler(
        inputCols=[
            "f_hour", "f_weekday", "f_weekend", "f_casual", "f_user_known",
            "enc_station_hour", "enc_support", "enc_station",
        ],
        outputCol="features",
    )
    gbt = GBTRegressor(
        featuresCol="features", labelCol="label", weightCol="trips", maxIter=40, maxDepth=5, stepSize=0.1, seed=seed
    )
    model = Pipeline(stages=[assembler, gbt]).fit(data)
    return model, enc.join(station_enc, "f_station").select(
        "f_station", "f_hour", "enc_station_hour", "enc_support", "enc_station"
    )


def _encode(rows: DataFrame, enc: DataFrame, station_enc: DataFrame | None = None) -> DataFrame:
    global_med = F.lit(math.log(600.0))
    out = attach(rows, enc.select("f_station", "f_hour", "enc_station_hour", "enc_support"), ["f_station", "f_hour"])
    if station_enc is not None:
        out = attach(out, station_enc.select("f_station", "enc_station").distinct(), ["f_station"])
    return out.withColumns(
        {
            "enc_station": F.coalesce(F.col("enc_station"), F.col("enc_station_hour"), global_med),
            "enc_station_hour": F.coalesce(F.col("enc_station_hour"), F.col("enc_station"), global_med),
            "enc_support": F.coalesce(F.col("enc_support"), F.lit(0.0)),
        }
    )


def predict_durations(model: PipelineModel, encoding: DataFrame, trips: DataFrame) -> DataFrame:
    rows = start_features(trips)
    enc_sh = encoding.select("f_station", "f_hour", "enc_station_hour", "enc_support")
    enc_s = encoding.select("f_station", "enc_station").distinct()
    scored = model.transform(_encode(rows, enc_sh, enc_s))
    return scored.select("trip_id", F.exp(F.col("prediction")).alias("predicted_duration"))


# --- rider type ------------------------------------------------------------------------------


def rider_features(trips: DataFrame) -> DataFrame:
    d = F.col("trip_duration_seconds").cast("double")
    return start_features(trips).withColumns(
        {
            "f_logdur": F.when(d > 0, F.log(d)).otherwise(F.lit(0.0)),
            "f_dur_missing": (d.isNull() | (d <= 0)).cast("double"),
            "f_round_trip": (F.col("to_station_id") == F.col("from_station_id")).cast("double"),
        }
    ).fillna({"f_round_trip": 0.0})


def fit_rider_model(train: DataFrame) -> PipelineModel:
    """Logistic regression for 'is a casual rider'; never sees user_type as a feature."""
    rows = rider_features(train).withColumn("label", (F.col("user_type") == F.lit(CASUAL)).cast("double"))
    stages = [
        StringIndexer(inputCol="f_station", outputCol="station_ix", handleInvalid="keep"),
        StringIndexer(inputCol="f_hour_s", outputCol="hour_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["station_ix", "hour_ix"], outputCols=["station_oh", "hour_oh"], handleInvalid="keep"),
        VectorAssembler(
            inputCols=["station_oh", "hour_oh", "f_weekday", "f_weekend", "f_logdur", "f_dur_missing", "f_round_trip"],
            outputCol="features",
        ),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=1e-3),
    ]
    return Pipeline(stages=stages).fit(rows.withColumn("f_hour_s", F.col("f_hour").cast("string")))


def score_riders(model: PipelineModel, trips: DataFrame) -> DataFrame:
    rows = rider_features(trips).withColumn("f_hour_s", F.col("f_hour").cast("string"))
    p = vector_to_array(F.col("probability"))[1]
    return model.transform(rows).select(
        "trip_id",
        p.alias("p_casual"),
        F.when(p >= 0.5, F.lit(CASUAL)).otherwise(F.lit(ANNUAL)).alias("predicted_user_type"),
    )


# --- station zones ---------------------------------------------------------------------------


def station_zones(stations: DataFrame, k: int = 8, seed: int = 11) -> tuple[DataFrame, object]:
    """K-means over station positions projected to km; each station with its zone and centre."""
    located = stations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    lat0 = located.agg(F.avg("lat")).first()[0] or 0.0
    pts = located.withColumns(
        {
            "x_km": F.col("lon") * F.lit(111.32 * math.cos(math.radians(lat0))),
            "y_km": F.col("lat") * F.lit(110.57),
        }
    )
    feats = VectorAssembler(inputCols=["x_km", "y_km"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="zone").fit(feats)
    zoned = model.transform(feats)
    centres = zoned.groupBy("zone").agg(F.avg("lat").alias("zone_lat"), F.avg("lon").alias("zone_lon"))
    out = zoned.join(F.broadcast(centres), "zone").select(
        "station_id",
        F.col("zone").cast("int").alias("zone"),
        "station_name",
        "lat",
        "lon",
        "zone_lat",
        "zone_lon",
    )
    return out, model


# --- next-day demand ---------------------------------------------------------------------------


def next_day_forecast(series: DataFrame) -> DataFrame:
    """Hourly departures per station for the day after the last one with a departure.

    Half comes from the same hour on the same weekday, half from the same hour
    on any day. Both are means over the whole past series in which a day counts
    half as much as one two weeks, or three days, later. A series without any
    departure gives no forecast.
    """
    last_day = series.where("departures > 0").agg(F.max(F.to_date("hour_start"))).first()[0]
    day, last = F.to_date("hour_start"), F.lit(last_day).cast("date")
    past = series.withColumn("age", F.date_diff(last, day)).where("age >= 0")
    same_weekday = F.when(F.col("age") % 7 == 6, F.pow(F.lit(0.5), F.col("age") / 14))
    any_day = F.pow(F.lit(0.5), F.col("age") / 3)
    mean = lambda weight: F.coalesce(F.sum(weight * F.col("departures")) / F.sum(weight), F.lit(0.0))
    forecast = past.groupBy("station_id", F.hour("hour_start").alias("h")).agg(
        (0.5 * mean(same_weekday) + 0.5 * mean(any_day)).alias("forecast_departures")
    )
    hour = F.to_timestamp(F.date_add(last, 1)) + F.make_interval(hours=F.col("h"))
    return forecast.select("station_id", hour.alias("hour_start"), "forecast_departures")


# --- duration anomalies ------------------------------------------------------------------------


def duration_anomalies(clean: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Robust z-score of each trip's log duration within its station, start hour and rider type.

    score = (log d - median) / (1.4826 * MAD) per group, from mergeable
    quantile sketches; groups whose spread is zero borrow the overall spread.
    Trips with no or non-positive duration get no score and are flagged.
    """
    keys = ["from_station_id", "hour", "user_type"]
    d = F.col("trip_duration_seconds").cast("double")
    rows = clean.select(
        "trip_id", "from_station_id", F.hour("trip_start_time").alias("hour"), "user_type", "trip_duration_seconds",
        F.when(d > 0, F.log(d)).alias("logd"),
    )
    med = rows.groupBy(*keys).agg(
        F.percentile_approx("logd", 0.5, 1000).alias("med"), F.count("logd").alias("group_trips")
    )
    with_med = attach(rows, med, keys)
    dev = F.abs(F.col("logd") - F.col("med"))
    mad = with_med.groupBy(*keys).agg(F.percentile_approx(dev, 0.5, 1000).alias("mad"))
    overall_mad = with_med.agg(F.percentile_approx(dev, 0.5, 1000)).first()[0] or 1.0
    scored = attach(with_med, mad, keys)
    spread = F.when(F.col("mad") > 0, F.col("mad")).otherwise(F.lit(overall_mad)) * F.lit(1.4826)
    score = F.try_divide(F.col("logd") - F.col("med"), spread)
    return scored.select(
        "trip_id",
        "from_station_id",
        "hour",
        "user_type",
        "trip_duration_seconds",
        F.exp("med").alias("typical_duration"),
        "group_trips",
        score.alias("anomaly_score"),
        (F.col("logd").isNull() | (F.abs(score) > F.lit(threshold))).alias("is_anomaly"),
    )


def baseline_station_hour_mean(train: DataFrame, scored_trips: DataFrame) -> DataFrame:
    """Baseline predictor: training mean duration of the station and start hour, else the overall mean."""
    tr = train.where(F.col("trip_duration_seconds").isNotNull())
    keys = ["from_station_id", "h"]
    per = tr.groupBy("from_station_id", F.hour("trip_start_time").alias("h")).agg(
        F.avg("trip_duration_seconds").alias("base")
    )
    overall = tr.agg(F.avg("trip_duration_seconds")).first()[0]
    rows = scored_trips.select("trip_id", "from_station_id", F.hour("trip_start_time").alias("h"))
    return attach(rows, per, keys).select(
        "trip_id", F.coalesce(F.col("base"), F.lit(overall)).alias("baseline")
    )


def cross_entropy(p: F.Column, y: F.Column) -> F.Column:
    eps = 1e-15
    pc = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    return -(y * F.log(pc) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - pc))

