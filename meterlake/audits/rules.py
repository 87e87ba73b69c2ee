"""Data quality audits: row labels, failure counts per rule, stricter rule sets, and the impact of waiving a rule."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators.quality import (
    QualitySpec,
    Rule,
    fails_any_rule,
    failed_rule_count,
    failure_reasons_text,
    status,
)
from meterlake.sources.dataset import read_raw_trips
from meterlake.trips import MONTH, YELLOW_SPEC, pickup_month

# Cases the six standard rules allow: missing amounts or passenger counts, and pickups outside January to May 2023.
STRICT_RULES = (
    Rule("missing_total_amount", "total_amount IS NULL OR isnan(total_amount)"),
    Rule("missing_passenger_count", "passenger_count IS NULL"),
    Rule(
        "pickup_out_of_period",
        "pickup_datetime < TIMESTAMP_NTZ '2023-01-01' OR pickup_datetime >= TIMESTAMP_NTZ '2023-06-01'",
    ),
)


def trip_quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every conformed bronze row with its failed rules and a pass/fail status."""
    return YELLOW_SPEC.labelled(read_raw_trips(spark, data_dir))


def quality_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows that fail each rule, and those that fail only that rule."""
    return count_rule_failures(read_raw_trips(spark, data_dir), YELLOW_SPEC)


def strict_quality_labels(
    spark: SparkSession, data_dir: str, added_rules: Sequence[Rule] = STRICT_RULES
) -> DataFrame:
    """Count bronze rows by failure reasons under a stricter rule set to show the impact of the added rules."""
    return evaluate_added_rules(
        read_raw_trips(spark, data_dir), YELLOW_SPEC, added_rules
    )


def rule_impact_on_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly average amount with all rules applied, and with each rule waived in turn."""
    return compute_averages_with_waivers(read_raw_trips(spark, data_dir), YELLOW_SPEC)


def count_rule_failures(raw_df: DataFrame, spec: QualitySpec) -> DataFrame:
    """Count failures per rule, including rules with none, in one pass that shuffles one row per input partition."""
    rule_stats = (
        F.struct(
            F.lit(rule.reason).alias("reason"),
            F.lit(rule_number).alias("rule_number"),
            F.count_if(rule.fires).alias("failed_rows"),
            F.count_if(rule.fires & F.col("one_reason")).alias("sole_reason_rows"),
        )
        for rule_number, rule in enumerate(spec.rules, start=1)
    )
    return (
        spec.conform(raw_df)
        .withColumn("one_reason", failed_rule_count(spec.rules) == 1)
        .agg(F.array(*rule_stats).alias("rules"), F.count("*").alias("row_count"))
        .select(F.inline("rules"), "row_count")
        .withColumn("failed_share", F.try_divide("failed_rows", "row_count"))
        .drop("row_count")
    )


def evaluate_added_rules(
    raw_df: DataFrame, spec: QualitySpec, added_rules: Sequence[Rule]
) -> DataFrame:
    """Count rows by failure reasons with ``added_rules`` appended; ``newly_failed`` marks rows failing only those."""
    has_failures = F.col("dq_failures") != ""
    return (
        spec.conform(raw_df)
        .groupBy(
            failure_reasons_text(spec.with_rules(*added_rules).rules).alias(
                "dq_failures"
            ),
            fails_any_rule(spec.rules).alias("failed_before"),
        )
        .agg(F.count("*").alias("row_count"))
        .select(
            "dq_failures",
            status(has_failures).alias("dq_status"),
            (has_failures & ~F.col("failed_before")).alias("newly_failed"),
            "row_count",
        )
    )


def compute_averages_with_waivers(raw_df: DataFrame, spec: QualitySpec) -> DataFrame:
    """Compute the trip count, added trips and average amount per ``waived_rule`` (or ``'none'``) and month.

    Waiving a rule accepts the valid trips plus those that fail only that rule. Trips are therefore pre-aggregated by
    month and sole failure reason, and only the aggregates are exploded per waiver. The null pickup rule cannot be
    waived because those rows have no month.
    """
    subtotals_df = (
        spec.conform(raw_df)
        .where(
            F.col("pickup_datetime").isNotNull() & (failed_rule_count(spec.rules) <= 1)
        )
        .groupBy(*pickup_month(), failure_reasons_text(spec.rules).alias("sole_reason"))
        .agg(
            F.count("*").alias("trips"),
            F.count("total_amount").alias("amounts"),
            F.sum("total_amount").alias("total"),
        )
    )
    is_valid = F.col("sole_reason") == ""
    all_waivers = F.lit(
        [
            "none",
            *(
                rule.reason
                for rule in spec.rules
                if rule.reason != "null_pickup_datetime"
            ),
        ]
    )
    return (
        subtotals_df.withColumn(
            "waived_rule",
            F.explode(F.when(is_valid, all_waivers).otherwise(F.array("sole_reason"))),
        )
        .groupBy("waived_rule", *MONTH)
        .agg(
            F.sum("trips").alias("trip_count"),
            F.sum(F.when(is_valid, 0).otherwise(F.col("trips"))).alias("added_trips"),
            F.try_divide(F.sum("total"), F.sum("amounts")).alias(
                "average_total_amount"
            ),
        )
    )
