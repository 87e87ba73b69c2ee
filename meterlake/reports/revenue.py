"""Revenue reports by month, zone, day and vendor. NaN and infinite amounts are excluded from revenue."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterlake.functions.clock import month_number
from meterlake.functions.numbers import finite_or_null, is_finite, sum_or_zero
from meterlake.lakehouse.trial import create_sandbox_lakehouse
from meterlake.sources.dataset import read_valid_trips
from meterlake.trips import MONTH, pickup_month_from_number

GRAINS = {
    "vendor_month": ("vendor_id", "pickup_year", "pickup_month"),
    "month": ("pickup_year", "pickup_month"),
    "year": ("pickup_year",),
    "vendor": ("vendor_id",),
    "total": (),
}


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fleet's monthly revenue with its month-over-month ratio and year-to-date total."""
    return revenue_growth(read_valid_trips(spark, data_dir))


def daily_revenue_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per pickup zone and day, with its trailing seven-day total and average amount."""
    return rolling_revenue(read_valid_trips(spark, data_dir, "pulocationid"))


def vendor_month_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and register a gold summary by vendor and month, with subtotals and a grand total, and read it back."""
    summary = create_sandbox_lakehouse(spark, data_dir, registered=True).gold_table(
        "vendor_month_subtotals"
    )
    summary.overwrite(subtotals(read_valid_trips(spark, data_dir)))
    return spark.table(summary.name)


def monthly_average_bridge(
    spark: SparkSession, data_dir: str, segment: str = "ratecodeid"
) -> DataFrame:
    """Decompose the month-over-month change in average amount into mix and price effects, by rate code by default."""
    return mix_and_price_effects(read_valid_trips(spark, data_dir, segment), segment)


def revenue_growth(trips: DataFrame) -> DataFrame:
    """Compute revenue growth per month with trips. Previous revenue is null if the prior calendar month had none."""
    stack_expr = """
        stack(2, month, trip_count, revenue, NULL, month + 1, NULL, NULL, revenue)
        AS (month, trip_count, revenue, previous_revenue)
    """
    ytd_window = Window.partitionBy("pickup_year").orderBy("pickup_month")
    return (
        trips.groupBy(month_number("pickup_datetime").alias("month"))
        .agg(
            F.count("*").alias("trip_count"),
            sum_or_zero(finite_or_null("total_amount")).alias("revenue"),
        )
        .selectExpr(stack_expr)
        .groupBy(*pickup_month_from_number("month"))
        .agg(
            *(
                F.max(metric).alias(metric)
                for metric in ("trip_count", "revenue", "previous_revenue")
            )
        )
        .where(F.col("trip_count").isNotNull())
        .withColumn("growth_factor", F.try_divide("revenue", "previous_revenue"))
        .withColumn("year_to_date_revenue", F.sum("revenue").over(ytd_window))
    )


def mix_and_price_effects(trips: DataFrame, segment: str) -> DataFrame:
    """Decompose each change in the monthly mean of finite amounts by ``segment``, treating null as its own segment.

    ``mix_effect`` is the change in a segment's trip share times its mean price over both months, and
    ``price_effect`` is the change in its price times its mean share. A month's effects sum to its total change. A
    segment that occurs in only one of the two months has no price effect.
    """
    stack_expr = """
        stack(2, month, trips, average, 0L, NULL, month + 1, 0L, NULL, trips, average)
        AS (month, trips, average_amount, previous_trips, previous_average)
    """
    metrics = ("trips", "average_amount", "previous_trips", "previous_average")
    shares = {
        share_column: F.try_divide(
            count_column, F.sum(count_column).over(Window.partitionBy(*MONTH))
        )
        for share_column, count_column in (
            ("trip_share", "trips"),
            ("previous_share", "previous_trips"),
        )
    }
    mean_price = "coalesce((average_amount + previous_average) / 2, average_amount, previous_average)"
    return (
        trips.where(is_finite("total_amount"))
        .groupBy(month_number("pickup_datetime").alias("month"), segment)
        .agg(F.count("*").alias("trips"), F.avg("total_amount").alias("average"))
        .selectExpr(segment, stack_expr)
        .groupBy(*pickup_month_from_number("month"), segment)
        .agg(*(F.max(metric).alias(metric) for metric in metrics))
        .withColumns(shares)
        .where("trip_share IS NOT NULL AND previous_share IS NOT NULL")
        .selectExpr(
            *MONTH,
            segment,
            *shares,
            "average_amount",
            "previous_average",
            f"(trip_share - previous_share) * {mean_price} AS mix_effect",
            "coalesce(average_amount - previous_average, 0) * (trip_share + previous_share) / 2 AS price_effect",
        )
    )


def rolling_revenue(trips: DataFrame, days: int = 7) -> DataFrame:
    """Aggregate trips to one row per zone and day, then add rolling totals over the last ``days`` calendar days."""
    window = (
        Window.partitionBy("pulocationid")
        .orderBy(F.unix_date("pickup_date"))
        .rangeBetween(1 - days, 0)
    )
    trailing_trips = F.sum("trip_count").over(window)
    trailing_revenue = F.sum("revenue").over(window)
    return (
        trips.where(is_finite("total_amount"))
        .groupBy("pulocationid", F.to_date("pickup_datetime").alias("pickup_date"))
        .agg(F.count("*").alias("trip_count"), F.sum("total_amount").alias("revenue"))
        .withColumns(
            {f"trips_{days}d": trailing_trips, f"revenue_{days}d": trailing_revenue}
        )
        .withColumn(
            f"average_amount_{days}d",
            F.col(f"revenue_{days}d") / F.col(f"trips_{days}d"),
        )
    )


def subtotals(trips: DataFrame) -> DataFrame:
    """Aggregate trips, passengers and revenue at each of the ``GRAINS``.

    The ``grain`` column distinguishes a null vendor from a subtotal. Trips are pre-aggregated at the finest grain, so
    the five grouping sets expand the aggregates rather than the individual trips.
    """
    finest_grain = GRAINS["vendor_month"]
    grain = F.lit(None)
    for name, columns in GRAINS.items():
        grouping_mask = int(
            "".join("0" if column in columns else "1" for column in finest_grain), 2
        )
        grain = F.when(F.grouping_id() == grouping_mask, name).otherwise(grain)
    metrics = {
        "trip_count": F.sum("trips"),
        "passenger_sum": F.sum("passengers"),
        "revenue": F.sum("takings"),
        "average_total_amount": F.try_divide(F.sum("takings"), F.sum("amounts")),
    }
    return (
        trips.groupBy(*finest_grain)
        .agg(
            F.count("*").alias("trips"),
            F.sum("passenger_count").alias("passengers"),
            F.sum(finite_or_null("total_amount")).alias("takings"),
            F.count(finite_or_null("total_amount")).alias("amounts"),
        )
        .groupingSets(list(GRAINS.values()), *finest_grain)
        .agg(
            grain.alias("grain"), *(expr.alias(name) for name, expr in metrics.items())
        )
        .select("grain", *finest_grain, *metrics)
    )
