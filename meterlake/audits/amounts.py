"""Distribution audits for valid trip amounts: month-over-month drift, and per-zone outliers and clipping bounds."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.clock import month_number
from meterlake.functions.numbers import to_cents, is_finite
from meterlake.operators.clipping import sigma_clip
from meterlake.operators.lookup import Lookup
from meterlake.operators.ordered import exact_quantiles, magnitude_block, running_totals
from meterlake.sources.dataset import read_valid_trips
from meterlake.trips import pickup_month_from_number


def monthly_amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in the distribution of trip amounts."""
    return compute_amount_drift(read_valid_trips(spark, data_dir))


def zone_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid trips whose amount is an outlier for their pickup zone."""
    return find_amount_outliers(read_valid_trips(spark, data_dir, "pulocationid"))


def zone_amount_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a robust mean and bounds for the amounts in each pickup zone using iterative sigma clipping."""
    return sigma_clip_amounts(read_valid_trips(spark, data_dir, "pulocationid"))


def compute_amount_drift(trips: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between the finite amounts of consecutive months.

    Each month's histogram is used twice, as the current side of its own comparison and as the previous side of the
    next month's, so that one running total yields both cumulative distributions.
    """
    stack_expr = (
        "stack(2, month, count, 0L, month + 1, 0L, count) AS (month, now, before)"
    )
    histograms = (
        trips.where(is_finite("total_amount"))
        .groupBy(month_number("pickup_datetime").alias("month"), "total_amount")
        .count()
        .selectExpr("total_amount", stack_expr)
        .groupBy("month", "total_amount")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    distance = "max(abs(try_divide(running_now, total_now) - try_divide(running_before, total_before)))"
    return (
        running_totals(
            histograms,
            ["month"],
            "total_amount",
            ["now", "before"],
            magnitude_block("total_amount"),
        )
        .groupBy(*pickup_month_from_number("month"))
        .agg(
            F.sum("now").alias("amount_count"),
            F.sum("before").alias("previous_count"),
            F.expr(distance).alias("ks_distance"),
        )
        .where("amount_count > 0 AND previous_count > 0")
    )


def find_amount_outliers(
    trips: DataFrame, iqr_multiplier: int = 3, min_trips: int = 20
) -> DataFrame:
    """Return trips whose amount is more than ``iqr_multiplier`` IQRs outside their zone's exact quartiles.

    Zones with fewer than ``min_trips`` finite amounts are skipped.
    """
    amounts = trips.where(
        F.col("pulocationid").isNotNull() & is_finite("total_amount")
    ).select(
        "vendor_id",
        "pickup_datetime",
        "dropoff_datetime",
        "pulocationid",
        to_cents("total_amount").alias("amount_cents"),
    )
    quartiles = {"q1_cents": Fraction(1, 4), "q3_cents": Fraction(3, 4)}
    zones = exact_quantiles(
        amounts,
        ["pulocationid"],
        "amount_cents",
        quartiles,
        magnitude_block("amount_cents", 16),
    )
    margin = (F.col("q3_cents") - F.col("q1_cents")) * iqr_multiplier
    return (
        Lookup.of(zones.where(F.col("value_count") >= min_trips))
        .join_to(amounts, ["pulocationid"], "inner")
        .where(
            ~F.col("amount_cents").between(
                F.col("q1_cents") - margin, F.col("q3_cents") + margin
            )
        )
        .select(*amounts.columns, *quartiles)
    )


def sigma_clip_amounts(
    trips: DataFrame, sigmas: float = 4.0, max_iters: int = 20
) -> DataFrame:
    """Summarize each pickup zone's finite amounts after iterative sigma clipping."""
    clipped = sigma_clip(
        trips.where(is_finite("total_amount")),
        "pulocationid",
        "total_amount",
        sigmas,
        max_iters,
    )
    return clipped.withColumnsRenamed(
        {"value_count": "amount_count", "passes": "rounds"}
    )
