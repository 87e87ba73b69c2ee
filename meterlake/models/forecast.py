"""Forecast hourly pickups per zone from the weekly seasonality of earlier months.

Each zone's prior is the fleet-wide weekly pattern, scaled to the zone's trip count. It is adjusted towards the zone's
observed counts at increasingly fine time granularities, with more shrinkage where the sample is small. High-volume
zones converge to their own pattern, while low-volume zones stay close to the fleet's.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.functions.numbers import sum_or_zero
from meterlake.sources.dataset import read_valid_trips
from meterlake.sources.scratch import materialize_with_metric

# Time granularities from coarse to fine, each with its prior weight: the expected trip count at which a zone's
# observed count gets half of the weight.
CORRECTIONS = ((("hour",), 5), (("weekend", "hour"), 30), (("weekday", "hour"), 300))

# Demand drifts, so the fleet-wide level is estimated from the most recent weeks.
RECENT_DAYS = 28


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual hourly pickups per zone for May 2023, trained on January to April."""
    trips = read_valid_trips(spark, data_dir, "pulocationid")
    rates = fit_weekly_rates(trips, date(2023, 1, 1), date(2023, 4, 30))
    return forecast_with_actuals(rates, trips, date(2023, 5, 1), date(2023, 5, 31))


def fit_weekly_rates(trips: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Estimate the pickup ``rate`` in each of the 168 hours of the week for every zone seen in the date range."""
    days = [
        first_day + timedelta(offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    if len(days) < 7:
        raise ValueError("a weekly pattern needs at least a week of history")
    recent_days = days[-RECENT_DAYS:]
    counts = (
        _count_hourly_pickups(trips, first_day, last_day)
        .groupBy("pulocationid", F.weekday("day").alias("weekday"), "hour")
        .agg(
            F.sum("count").alias("trips"),
            F.sum(F.when(F.col("day") >= recent_days[0], F.col("count"))).alias(
                "recent_trips"
            ),
        )
    )
    counts, (total_trips, recent_trips) = materialize_with_metric(
        counts, F.array(sum_or_zero("trips"), sum_or_zero("recent_trips"))
    )
    level = (
        (recent_trips / len(recent_days)) / (total_trips / len(days))
        if recent_trips
        else 1.0
    )

    fleet_shares = counts.groupBy("weekday", "hour").agg(
        (F.sum("trips") / max(total_trips, 1)).alias("fleet_share")
    )
    estimates = (
        counts.groupBy("pulocationid")
        .agg(F.sum("trips").alias("zone_trips"))
        .withColumn("weekday", _explode_range(0, 6))
        .withColumn("hour", _explode_range(0, 23))
        .join(fleet_shares, ["weekday", "hour"], "left")
        .join(counts, ["pulocationid", "weekday", "hour"], "left")
        .fillna({"trips": 0, "fleet_share": 0.0})
        .withColumns(
            {
                "weekend": F.col("weekday") >= 5,
                "expected": F.col("zone_trips") * F.col("fleet_share"),
            }
        )
    )
    for time_columns, prior_weight in CORRECTIONS:
        window = Window.partitionBy("pulocationid", *time_columns)
        correction = (F.sum("trips").over(window) + prior_weight) / (
            F.sum("expected").over(window) + prior_weight
        )
        estimates = estimates.withColumn("expected", F.col("expected") * correction)
    day_count = F.lit(
        [sum(day.weekday() == weekday for day in days) for weekday in range(7)]
    )[F.col("weekday")]
    return estimates.select(
        "pulocationid",
        "weekday",
        "hour",
        (F.col("expected") * level / day_count).alias("rate"),
    )


def forecast_with_actuals(
    rates: DataFrame, trips: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return forecast and actual pickups for each zone in ``rates`` and each wall-clock hour in the date range.

    Hours with no pickups are included.
    """
    actuals = _count_hourly_pickups(trips, first_day, last_day)
    return (
        rates.withColumn("day", _explode_range(first_day, last_day))
        .where(F.weekday("day") == F.col("weekday"))
        .join(actuals, ["pulocationid", "day", "hour"], "left")
        .selectExpr(
            "pulocationid",
            "CAST(day AS TIMESTAMP_NTZ) + INTERVAL 1 HOUR * hour AS hour_start",
            "coalesce(count, 0) AS actual_trips",
            "rate AS forecast_trips",
        )
    )


def _count_hourly_pickups(
    trips: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    start, end = (
        f"TIMESTAMP_NTZ '{day}'" for day in (first_day, last_day + timedelta(1))
    )
    filtered = trips.where(
        f"pulocationid IS NOT NULL AND pickup_datetime >= {start} AND pickup_datetime < {end}"
    )
    pickups = filtered.selectExpr(
        "pulocationid", "date(pickup_datetime) AS day", "hour(pickup_datetime) AS hour"
    )
    return pickups.groupBy(pickups.columns).count()


def _explode_range(first: int | date, last: int | date) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))
