"""The two core business metrics: average total amount by month and average passenger count by hour."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.clock import in_months
from meterlake.functions.numbers import rounded_mean
from meterlake.sources.dataset import read_valid_trips
from meterlake.trips import MONTH, pickup_hour


def monthly_average_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average total amount of valid trips per month."""
    return monthly_average(read_valid_trips(spark, data_dir))


def hourly_average_passengers(
    spark: SparkSession, data_dir: str, year: int = 2023, month: int = 5
) -> DataFrame:
    """Return the average passenger count of valid trips per hour of day for one month."""
    return hourly_average(read_valid_trips(spark, data_dir), year, month)


def monthly_average(trips: DataFrame) -> DataFrame:
    """Return the rounded mean of non-null amounts in silver ``trips`` per month, in chronological order."""
    return (
        trips.groupBy(*MONTH)
        .agg(rounded_mean("total_amount").alias("average_total_amount"))
        .orderBy(*MONTH)
    )


def hourly_average(trips: DataFrame, year: int, month: int) -> DataFrame:
    """Return the rounded mean of non-null passenger counts per pickup hour for one month of silver ``trips``.

    The month is filtered twice: the year and month predicates enable partition pruning on a stored silver table, and
    the timestamp range enables row group skipping when the trips are derived directly from bronze.
    """
    return (
        trips.where(f"pickup_year = {year:d} AND pickup_month = {month:d}")
        .where(in_months("pickup_datetime", year, month))
        .groupBy(pickup_hour())
        .agg(rounded_mean("passenger_count").alias("average_passenger_count"))
        .orderBy("pickup_hour")
    )
