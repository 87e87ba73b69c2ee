"""Predict trip durations to validate reported times more precisely than the 24-hour rule.

Log duration is regressed on log distance, hour of day for weekdays and weekends, and pickup zone. On the log scale
the fit approximates the median and is robust to a few long waits.
"""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.models.additive import AdditiveModel, factor_level_columns
from meterlake.models.holdout import split_at_month
from meterlake.sources.dataset import read_valid_trips
from meterlake.sources.scratch import scratch_folder
from meterlake.sources.tables import Table
from meterlake.trips import ROUTE, duration_seconds

MIN_DURATION_SECONDS = 60
MAX_DURATION_SECONDS = 10_800
MAX_DISTANCE_MILES = 100

FACTORS = {
    "hour": "hour(pickup_datetime)",
    "hour_and_weekend": "hour(pickup_datetime) + if(weekday(pickup_datetime) >= 5, 24, 0)",
    "pickup_zone": "pulocationid",
}
NUMERIC_FEATURES = {
    "log_miles": "ln(trip_distance + 0.1)",
    "log_miles_squared": "pow(ln(trip_distance + 0.1), 2)",
}

# Ridge penalty as an equivalent trip count: the effect of a zone with fewer trips is shrunk by more than half.
PRIOR_TRIPS = 10

# Fallback prediction when there is no training data.
DEFAULT_DURATION_SECONDS = 900


def trip_duration_prediction(
    spark: SparkSession, data_dir: str, year: int = 2023, month: int = 5
) -> DataFrame:
    """Train on trips before the given month, save the model, and predict durations from that month onwards."""
    trips = prepare_duration_data(
        read_valid_trips(spark, data_dir, *ROUTE, "trip_distance")
    )
    train_df, test_df = split_at_month(trips, year, month)
    model_table = Table(spark, scratch_folder(spark, "duration-model"))
    train_duration_model(train_df).save(model_table)
    return predict_durations(AdditiveModel.load(model_table), test_df)


def prepare_duration_data(trips: DataFrame) -> DataFrame:
    """Select pickup time, route, distance and ``actual_seconds`` for trips with a plausible duration and distance."""
    return trips.select(
        "pickup_datetime",
        *ROUTE,
        "trip_distance",
        duration_seconds().alias("actual_seconds"),
    ).where(
        F.col("actual_seconds").between(MIN_DURATION_SECONDS, MAX_DURATION_SECONDS)
        & (F.col("trip_distance") > 0)
        & (F.col("trip_distance") <= MAX_DISTANCE_MILES)
    )


def train_duration_model(trips: DataFrame) -> AdditiveModel:
    """Fit the model to the output of :func:`prepare_duration_data`.

    The input is scanned once and aggregated to means per hour, zone and distance bucket.
    """
    aggregated = (
        _with_features(trips)
        .groupBy(*FACTORS, F.floor("log_miles").alias("miles_band"))
        .agg(
            F.count("*").alias("weight"),
            F.avg(F.log("actual_seconds")).alias("label"),
            *(F.avg(name).alias(name) for name in NUMERIC_FEATURES),
        )
    )
    return AdditiveModel.fit(
        LinearRegression(),
        aggregated,
        FACTORS,
        [*NUMERIC_FEATURES],
        PRIOR_TRIPS,
        math.log(DEFAULT_DURATION_SECONDS),
    )


def predict_durations(model: AdditiveModel, trips: DataFrame) -> DataFrame:
    """Add ``predicted_seconds``, which depends only on the pickup time, the pickup zone and the distance."""
    seconds = F.least(
        F.greatest(F.exp("total"), F.lit(MIN_DURATION_SECONDS)),
        F.lit(MAX_DURATION_SECONDS),
    )
    return model.with_total(_with_features(trips), FACTORS).select(
        *trips.columns, seconds.alias("predicted_seconds")
    )


def _with_features(trips: DataFrame) -> DataFrame:
    return trips.select(
        "*",
        *factor_level_columns(FACTORS),
        *(F.expr(expr).alias(name) for name, expr in NUMERIC_FEATURES.items()),
    )
