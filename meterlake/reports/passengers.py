"""Passenger reports: hourly averages across both fleets and imputation of missing passenger counts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import in_months
from meterlake.functions.numbers import sum_or_zero
from meterlake.operators.schemas import union_with_label
from meterlake.sources.dataset import (
    GREEN_MAY,
    MAY,
    open_landing_folder,
    read_valid_trips,
)
from meterlake.sources.scratch import materialize_with_metric
from meterlake.trips import (
    GREEN_TIME_COLUMNS,
    MONTH,
    RAW_DROPOFF,
    RAW_PICKUP,
    build_fleet_spec,
    pickup_hour,
)


def fleet_hourly_passengers(
    spark: SparkSession, data_dir: str, year: int = 2023, month: int = 5
) -> DataFrame:
    """Return hourly trip counts and average passengers per fleet and combined; unparseable counts become null."""
    yellow, green = open_landing_folder(spark, data_dir).open([MAY, GREEN_MAY])
    fleets = {
        "yellow": build_fleet_spec(
            RAW_PICKUP, RAW_DROPOFF, lenient=["passenger_count"]
        ).passing(yellow.read()),
        "green": build_fleet_spec(
            *GREEN_TIME_COLUMNS, lenient=["passenger_count"]
        ).passing(green.read()),
    }
    return hourly_passengers_by_fleet(fleets, year, month)


def passenger_count_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return passenger totals per month and hour, imputing the null counts that the quality rules allow."""
    return estimated_passengers(read_valid_trips(spark, data_dir, "pulocationid"))


def hourly_passengers_by_fleet(
    fleets: Mapping[str, DataFrame], year: int, month: int
) -> DataFrame:
    """Aggregate one month of silver trips by fleet and hour, with a trip-weighted rollup labelled ``'all'``."""
    month_trips = {
        name: trips.where(in_months("pickup_datetime", year, month))
        for name, trips in fleets.items()
    }
    return (
        union_with_label(month_trips, "fleet", pickup_hour(), "passenger_count")
        .groupBy("fleet", "pickup_hour")
        .agg(*_passenger_aggregates())
        .withColumn("fleet", F.explode(F.array("fleet", F.lit("all"))))
        .groupBy("fleet", "pickup_hour")
        .agg(
            F.sum("trips").alias("trip_count"),
            _mean_passengers().alias("average_passenger_count"),
        )
    )


def estimated_passengers(trips: DataFrame) -> DataFrame:
    """Impute null passenger counts with the zone-hour mean, falling back to the hourly mean, overall mean, then 1.

    Trips with the same month, hour and zone get the same estimate, so they are pre-aggregated once at that grain and
    all three means are derived from the aggregates. This avoids joining estimates back to individual trips.
    """
    totals = trips.groupBy(*MONTH, pickup_hour(), "pulocationid").agg(
        *_passenger_aggregates()
    )
    totals, overall_mean = materialize_with_metric(totals, _mean_passengers())
    hour_means = totals.groupBy("pickup_hour").agg(
        _mean_passengers().alias("hour_mean")
    )
    zone_hour_window = Window.partitionBy("pulocationid", "pickup_hour")
    zone_mean = F.try_divide(
        F.sum("passengers").over(zone_hour_window),
        F.sum("counted_trips").over(zone_hour_window),
    )
    has_zone = F.col("pulocationid").isNotNull()
    estimate = F.coalesce(
        F.when(has_zone, zone_mean), "hour_mean", F.lit(overall_mean), F.lit(1.0)
    )
    return (
        totals.join(hour_means, "pickup_hour")
        .withColumns(
            {
                "estimate": estimate,
                "uncounted_trips": F.col("trips") - F.col("counted_trips"),
            }
        )
        .groupBy(*MONTH, "pickup_hour")
        .agg(
            F.sum("trips").alias("trip_count"),
            F.sum("uncounted_trips").alias("imputed_trips"),
            F.sum("passengers").alias("known_passengers"),
            F.expr("sum(passengers + uncounted_trips * estimate)").alias(
                "estimated_passengers"
            ),
        )
    )


def _passenger_aggregates() -> list[Column]:
    return [
        F.count("*").alias("trips"),
        F.count("passenger_count").alias("counted_trips"),
        sum_or_zero("passenger_count").alias("passengers"),
    ]


def _mean_passengers() -> Column:
    return F.try_divide(F.sum("passengers"), F.sum("counted_trips"))
