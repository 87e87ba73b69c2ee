"""Predict whether a trip receives a tip. Cash tips are not recorded, so only card payments are used.

The model is a logistic regression on categorical vendor, time, location and distance features.
"""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.numbers import is_finite
from meterlake.models.additive import AdditiveModel, factor_level_columns
from meterlake.models.holdout import area_under_roc, split_at_month
from meterlake.operators.lookup import Lookup
from meterlake.sources.dataset import taxi_zones, read_valid_trips
from meterlake.sources.literals import literal_table
from meterlake.sources.scratch import scratch_folder
from meterlake.sources.tables import Table
from meterlake.trips import ROUTE

FACTORS = {
    "vendor": "vendor_id",
    "hour": "hour(pickup_datetime)",
    "part_of_day": "hour(pickup_datetime) div 4",
    "weekend": "weekday(pickup_datetime) div 5",
    "pickup_zone": "pulocationid",
    "pickup_borough": "borough",
    "pickup_service": "service_zone",
    "dropoff_service": "dropoff_service_zone",
    "miles_doubling": "if(trip_distance > 0 AND trip_distance <= 100, floor(log2(trip_distance + 1)), NULL)",
}

# Precision of the normal prior on each category's effect, which prevents overfitting on rare zones.
PRIOR_PRECISION = 4

log = logging.getLogger(__name__)


def tip_likelihood_model(
    spark: SparkSession,
    data_dir: str,
    year: int = 2023,
    month: int = 5,
    model_folder: str | None = None,
) -> DataFrame:
    """Train on card trips before the given month, score the remaining ones, and save the model and its ROC AUC.

    The ``effects`` and ``evaluation`` tables are written to ``model_folder``, which defaults to a scratch folder.
    """
    zones = Lookup.of(
        taxi_zones(spark, data_dir).select("locationid", "borough", "service_zone")
    )
    trips = prepare_tip_data(
        read_valid_trips(
            spark, data_dir, *ROUTE, "trip_distance", "payment_type", "tip_amount"
        )
    )
    train_df, test_df = split_at_month(trips, year, month)
    folder = model_folder or scratch_folder(spark, "tip-model")
    model_table = Table(spark, f"{folder}/effects")
    train_tip_model(train_df, zones).save(model_table)
    predictions = score_tips(AdditiveModel.load(model_table), test_df, zones)
    record_evaluation(predictions, Table(spark, f"{folder}/evaluation"))
    return predictions


def record_evaluation(predictions: DataFrame, table: Table) -> None:
    """Save and log the ``area_under_roc`` of the predictions. It is null unless both classes are present."""
    auc = area_under_roc(predictions, "tip_probability", "tipped")
    table.overwrite(literal_table(table.spark, [(auc,)], "area_under_roc double"))
    log.info("area under the ROC curve on later trips: %s", auc)


def prepare_tip_data(trips: DataFrame) -> DataFrame:
    """Select the model inputs and the ``tipped`` label for card trips with a finite tip amount."""
    return trips.where((F.col("payment_type") == 1) & is_finite("tip_amount")).select(
        "vendor_id",
        "pickup_datetime",
        *ROUTE,
        "trip_distance",
        (F.col("tip_amount") > 0).alias("tipped"),
    )


def train_tip_model(trips: DataFrame, zones: Lookup) -> AdditiveModel:
    """Fit the log odds of a tip to the output of :func:`prepare_tip_data`. Empty input gives a probability of 0.5."""
    label = F.col("tipped").cast("double").alias("label")
    aggregated = (
        _with_features(trips, zones)
        .groupBy(*FACTORS, label)
        .agg(F.count("*").alias("weight"))
    )
    estimator = LogisticRegression(family="binomial", tol=1e-4)
    return AdditiveModel.fit(
        estimator, aggregated, FACTORS, [], PRIOR_PRECISION, untrained=0.0
    )


def score_tips(model: AdditiveModel, trips: DataFrame, zones: Lookup) -> DataFrame:
    """Add ``tip_probability`` to every trip, including those with missing features."""
    probability = (1 / (1 + F.exp(-F.col("total")))).alias("tip_probability")
    return model.with_total(_with_features(trips, zones), FACTORS).select(
        *trips.columns, probability
    )


def _with_features(trips: DataFrame, zones: Lookup) -> DataFrame:
    pickup_zones = zones.select(
        pulocationid="locationid", borough="borough", service_zone="service_zone"
    )
    dropoff_zones = zones.select(
        dolocationid="locationid", dropoff_service_zone="service_zone"
    )
    enriched = dropoff_zones.join_to(
        pickup_zones.join_to(trips, ["pulocationid"]), ["dolocationid"]
    )
    return enriched.select(*trips.columns, *factor_level_columns(FACTORS))
