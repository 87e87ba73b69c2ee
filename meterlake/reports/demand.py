"""Demand reports: trip counts by weekday and hour, duration percentiles and peak concurrency."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators.intervals import daily_peak_overlap
from meterlake.operators.ordered import exact_quantiles
from meterlake.sources.dataset import read_valid_trips
from meterlake.trips import MONTH, duration_seconds, pickup_hour

WEEKDAYS = (
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
)


def weekday_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by hour of day and weekday for each month, pivoted for a heat map."""
    return demand_heat_map(read_valid_trips(spark, data_dir))


def hourly_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact 50th, 90th and 99th percentiles of trip duration per month and hour of day."""
    return duration_percentiles(read_valid_trips(spark, data_dir))


def daily_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum number of concurrent trips per day, which is the fleet size required that day."""
    return peak_concurrency(read_valid_trips(spark, data_dir))


def demand_heat_map(trips: DataFrame) -> DataFrame:
    """Return one row per month and hour, with a trip count per weekday and the mean of non-null passenger counts."""
    return (
        trips.withColumn("weekday", F.weekday("pickup_datetime"))
        .groupBy(*MONTH, pickup_hour())
        .agg(
            *(
                F.count_if(F.col("weekday") == index).alias(name)
                for index, name in enumerate(WEEKDAYS)
            ),
            F.avg("passenger_count").alias("average_passenger_count"),
        )
    )


def duration_percentiles(
    trips: DataFrame, percents: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Compute discrete (non-interpolated) percentiles of trip duration per month and hour.

    Valid durations are integers from 0 to 86400 seconds, so each group's histogram is bounded regardless of trip count.
    """
    durations = trips.select(*MONTH, pickup_hour(), duration_seconds().alias("seconds"))
    quantiles = {f"p{percent}_seconds": Fraction(percent, 100) for percent in percents}
    percentiles = exact_quantiles(
        durations, [*MONTH, "pickup_hour"], "seconds", quantiles
    )
    return percentiles.withColumnRenamed("value_count", "trip_count")


def peak_concurrency(trips: DataFrame) -> DataFrame:
    """Return each day's peak concurrency, the time it was first reached, and the number of trips active that day."""
    renames = {"day": "service_date", "peak": "peak_trips", "active": "active_trips"}
    return daily_peak_overlap(
        trips, "pickup_datetime", "dropoff_datetime"
    ).withColumnsRenamed(renames)
