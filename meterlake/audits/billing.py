"""Billing audits for the monthly metrics: totals that do not match their fare components, and refunded charges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.numbers import to_cents, is_finite
from meterlake.operators.quality import QualitySpec, fails_any_rule
from meterlake.sources.dataset import read_raw_trips
from meterlake.trips import ROUTE, TRIP_KEY, YELLOW_SPEC, pickup_month

# Fare components that should sum to total_amount.
FARE_COMPONENT_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)


def fare_component_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often and by how much each vendor's totals differ from the sum of the fare components."""
    return summarize_billing_discrepancies(
        read_raw_trips(spark, data_dir), FARE_COMPONENT_COLUMNS
    )


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match quarantined refunds to their original charges, which remain in silver and overstate revenue."""
    return match_refunds(read_raw_trips(spark, data_dir), YELLOW_SPEC)


def monthly_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly silver revenue net of duplicate charges and refunds."""
    return compute_net_revenue(read_raw_trips(spark, data_dir), YELLOW_SPEC)


def summarize_billing_discrepancies(
    bronze: DataFrame, component_cols: Sequence[str]
) -> DataFrame:
    """Aggregate row counts and discrepancies in cents by vendor and ``verdict``.

    Null or non-finite components are treated as zero.
    """
    component_sum = sum(
        F.coalesce(to_cents(column), F.lit(0)) for column in component_cols
    )
    verdict = """
        CASE WHEN gap IS NULL THEN 'no_total' WHEN gap > 0 THEN 'total_higher' WHEN gap < 0 THEN 'total_lower'
             ELSE 'balanced' END
    """
    return (
        bronze.select(
            "vendorid", (to_cents("total_amount") - component_sum).alias("gap")
        )
        .groupBy("vendorid", F.expr(verdict).alias("verdict"))
        .agg(
            F.count("*").alias("row_count"),
            F.sum("gap").alias("gap_cents"),
            F.max(F.abs("gap")).alias("largest_gap_cents"),
        )
    )


def match_refunds(raw: DataFrame, spec: QualitySpec) -> DataFrame:
    """Count ``refund_rows``, valid ``charge_rows`` and ``matched_pairs`` per trip key and ``refund_amount``.

    Each refund cancels one charge, so the number of pairs is the smaller of the two counts. Counting both sides in one
    aggregation avoids a many-to-many join, which would explode on heavily duplicated trip keys.
    """
    return (
        _select_charges_and_refunds(raw, spec)
        .groupBy(*TRIP_KEY, F.abs("total_amount").alias("refund_amount"))
        .agg(
            F.count_if("is_refund").alias("refund_rows"),
            F.count_if(~F.col("is_refund")).alias("charge_rows"),
        )
        .where(F.col("refund_rows") > 0)
        .withColumn("matched_pairs", F.least("refund_rows", "charge_rows"))
    )


def compute_net_revenue(raw: DataFrame, spec: QualitySpec) -> DataFrame:
    """Reconcile ``booked`` revenue to ``net`` revenue for each month, in cents.

    Each trip is charged once, at the highest amount among its valid records; the duplicates count as ``repeated``. Its
    largest refund, full or partial, is deducted as ``refunded``, capped at the amount charged.
    """
    trips = (
        _select_charges_and_refunds(raw, spec)
        .withColumn("cents", to_cents("total_amount"))
        .groupBy(*TRIP_KEY)
        .agg(
            F.expr("count_if(NOT is_refund) AS records"),
            F.expr("sum(greatest(cents, 0)) AS booked"),
            F.expr("max(cents) AS charged"),
            F.expr("least(greatest(-min(cents), 0), max(cents)) AS refunded"),
        )
        .where("records > 0")
    )
    return trips.groupBy(*pickup_month()).agg(
        F.sum("records").alias("record_count"),
        F.count("*").alias("trip_count"),
        F.expr("count_if(refunded > 0) AS refunded_trips"),
        F.sum("booked").alias("booked_cents"),
        F.expr("sum(booked - charged) AS repeated_cents"),
        F.sum("refunded").alias("refunded_cents"),
        F.expr("sum(charged - refunded) AS net_cents"),
    )


def _select_charges_and_refunds(raw: DataFrame, spec: QualitySpec) -> DataFrame:
    """Select valid trips and refunds (rows with a negative amount), excluding non-finite amounts."""
    return (
        spec.conform(raw, *ROUTE)
        .withColumn("is_refund", F.col("total_amount") < 0)
        .where(
            is_finite("total_amount")
            & (F.col("is_refund") | ~fails_any_rule(spec.rules))
        )
    )
