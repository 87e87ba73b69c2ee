"""Estimate each month's effective tariff from metered trips to explain changes in the monthly average."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.sources.dataset import read_valid_trips
from meterlake.trips import MONTH, duration_seconds

_ELIGIBLE_TRIP_FILTER = """
    ratecodeid = 1 AND minutes BETWEEN 1 AND 180
    AND trip_distance > 0 AND trip_distance <= 100 AND fare_amount > 0 AND fare_amount <= 500
"""

# Fractions of variance this small are treated as floating-point error.
_EPSILON = 1e-12


def monthly_fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's base fare, price per mile and price per minute, with the RMSE of the fit."""
    return fit_monthly_tariff(
        read_valid_trips(spark, data_dir, "ratecodeid", "trip_distance", "fare_amount")
    )


def fit_monthly_tariff(trips: DataFrame, min_trips: int = 100) -> DataFrame:
    """Regress fare on distance and minutes for every month with at least ``min_trips`` eligible trips.

    A single aggregation computes the covariances for all months, and least squares is solved in closed form. The fit
    is null when distance and minutes are constant or collinear, because there is no unique solution.
    """
    moments = {
        "mean_fare": "avg(fare_amount)",
        "mean_miles": "avg(trip_distance)",
        "mean_minutes": "avg(minutes)",
        "fare_fare": "var_pop(fare_amount)",
        "miles_miles": "var_pop(trip_distance)",
        "minutes_minutes": "var_pop(minutes)",
        "miles_minutes": "covar_pop(trip_distance, minutes)",
        "fare_miles": "covar_pop(fare_amount, trip_distance)",
        "fare_minutes": "covar_pop(fare_amount, minutes)",
    }
    determinant = F.expr(
        "miles_miles * minutes_minutes - miles_minutes * miles_minutes"
    )
    safe_determinant = F.when(
        determinant > F.expr("miles_miles * minutes_minutes") * _EPSILON, determinant
    )
    mse = F.expr("fare_fare - per_mile * fare_miles - per_minute * fare_minutes")
    return (
        trips.withColumn("minutes", duration_seconds() / 60)
        .where(_ELIGIBLE_TRIP_FILTER)
        .groupBy(*MONTH)
        .agg(
            F.count("*").alias("trip_count"),
            *(F.expr(moment).alias(name) for name, moment in moments.items()),
        )
        .where(F.col("trip_count") >= min_trips)
        .withColumns(
            {
                "per_mile": F.expr(
                    "fare_miles * minutes_minutes - fare_minutes * miles_minutes"
                )
                / safe_determinant,
                "per_minute": F.expr(
                    "fare_minutes * miles_miles - fare_miles * miles_minutes"
                )
                / safe_determinant,
            }
        )
        .select(
            *MONTH,
            "trip_count",
            F.expr(
                "mean_fare - per_mile * mean_miles - per_minute * mean_minutes AS base_fare"
            ),
            "per_mile",
            "per_minute",
            F.when(mse <= F.col("fare_fare") * _EPSILON, 0.0)
            .otherwise(F.sqrt(mse))
            .alias("rmse"),
        )
    )
