"""Data-quality failures by vendor, day and segment, with samples for manual review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.numbers import exact_product
from meterlake.operators.ordered import top_n_per_group
from meterlake.operators.quality import QualitySpec, fails_any_rule
from meterlake.sources.dataset import read_raw_trips
from meterlake.sources.scratch import materialize, materialize_with_metric
from meterlake.trips import MONTH, YELLOW_SPEC, pickup_month

SEGMENT_COLUMNS = ("vendorid", "payment_type", "store_and_fwd_flag")


def vendor_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vendor's monthly pass rate and most common quarantine reason."""
    return build_vendor_scorecard(read_raw_trips(spark, data_dir), YELLOW_SPEC)


def daily_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily failure rates, flagging days with more than twice the rate of the preceding seven days."""
    return flag_daily_failure_spikes(read_raw_trips(spark, data_dir), YELLOW_SPEC)


def quarantine_root_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vendor, payment type and store-and-forward segments with at least twice a rule's overall failure rate."""
    return find_root_causes(
        read_raw_trips(spark, data_dir), YELLOW_SPEC, SEGMENT_COLUMNS
    )


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample up to 20 quarantined rows per combination of failure reasons for manual review."""
    return sample_per_reason(
        materialize(YELLOW_SPEC.failing(read_raw_trips(spark, data_dir)))
    )


def build_vendor_scorecard(raw: DataFrame, spec: QualitySpec) -> DataFrame:
    """Compute row counts, failure counts and the top reason per vendor and month. Ties go to the earlier rule."""
    max_failures = F.array_max("per_rule")
    reason_names = F.lit([rule.reason for rule in spec.rules])
    return (
        spec.conform(raw)
        .groupBy("vendor_id", *pickup_month())
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(fails_any_rule(spec.rules)).alias("failed_rows"),
            F.array(*(F.count_if(rule.fires) for rule in spec.rules)).alias("per_rule"),
        )
        .select(
            "vendor_id",
            *MONTH,
            "row_count",
            "failed_rows",
            F.expr("(row_count - failed_rows) / row_count").alias("pass_rate"),
            F.when(
                max_failures > 0,
                reason_names[F.array_position("per_rule", max_failures) - 1],
            ).alias("top_reason"),
            max_failures.alias("top_reason_rows"),
        )
    )


def flag_daily_failure_spikes(
    raw: DataFrame,
    spec: QualitySpec,
    baseline_days: int = 7,
    factor: int = 2,
    min_rows: int = 10,
) -> DataFrame:
    """Flag days with at least ``min_rows`` rows whose failure rate exceeds ``factor`` times the trailing baseline.

    Each day's counts are exploded to the days whose baseline includes them, which avoids a single-partition sort.
    Rates are compared as exact fractions.
    """
    daily_counts = (
        spec.conform(raw)
        .where(F.col("pickup_datetime").isNotNull())
        .groupBy(F.to_date("pickup_datetime").alias("day"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(fails_any_rule(spec.rules)).alias("failed"),
        )
    )
    with_baseline = (
        daily_counts.withColumn(
            "ahead", F.explode(F.sequence(F.lit(0), F.lit(baseline_days)))
        )
        .groupBy(F.date_add("day", "ahead").alias("pickup_date"))
        .agg(
            F.expr("sum(rows) FILTER (WHERE ahead = 0) AS row_count"),
            F.expr("sum(failed) FILTER (WHERE ahead = 0) AS failed_rows"),
            F.expr("sum(rows) FILTER (WHERE ahead > 0) AS baseline_rows"),
            F.expr("sum(failed) FILTER (WHERE ahead > 0) AS baseline_failed"),
        )
        .where(F.col("row_count").isNotNull())
    )
    is_spike = exact_product(
        F.col("failed_rows"), F.col("baseline_rows")
    ) > exact_product(F.col("baseline_failed") * factor, F.col("row_count"))
    return with_baseline.select(
        "pickup_date",
        "row_count",
        "failed_rows",
        F.expr("failed_rows / row_count AS failure_rate"),
        F.expr("baseline_failed / baseline_rows AS baseline_rate"),
        F.coalesce((F.col("row_count") >= min_rows) & is_spike, F.lit(False)).alias(
            "alert"
        ),
    )


def find_root_causes(
    raw: DataFrame,
    spec: QualitySpec,
    columns: Sequence[str],
    min_lift: int = 2,
    min_failed_rows: int = 5,
) -> DataFrame:
    """For each rule, find the segments whose failure rate is at least ``min_lift`` times the overall rate.

    A segment is defined by non-null values for a subset of the raw ``columns``; the others are reported as null. Rows
    are pre-aggregated by value combination, so the cube expands only those counts rather than the raw rows.
    """
    metrics = {
        f"failed_{index}": F.count_if(rule.fires)
        for index, rule in enumerate(spec.rules)
    }
    metrics["segment_rows"] = F.count("*")
    counts = (
        spec.conform(raw, *columns)
        .groupBy(*columns)
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    counts, (*total_failures, total_rows) = materialize_with_metric(
        counts, F.array(*map(F.sum, metrics))
    )

    is_segment = " AND ".join(
        f"(grouping({column}) = 1 OR {column} IS NOT NULL)" for column in columns
    )
    rule_stats = (
        F.struct(
            F.lit(rule.reason).alias("reason"),
            F.col(f"failed_{index}").alias("failed_rows"),
            F.lit(total_failures[index]).cast("long").alias("all_failed"),
        )
        for index, rule in enumerate(spec.rules)
    )
    observed = exact_product(F.col("failed_rows"), F.lit(total_rows))
    expected = exact_product(F.col("segment_rows"), F.col("all_failed"))
    return (
        counts.cube(*columns)
        .agg(
            *(F.sum(name).alias(name) for name in metrics),
            F.expr(is_segment).alias("is_segment"),
        )
        .where("is_segment")
        .dropna(how="all", subset=list(columns))
        .select(*columns, "segment_rows", F.inline(F.array(*rule_stats)))
        .where(
            (F.col("failed_rows") >= min_failed_rows)
            & (observed >= expected * min_lift)
        )
        .select(
            "reason",
            *columns,
            "segment_rows",
            "failed_rows",
            (observed / expected.cast("double")).alias("lift"),
        )
    )


def sample_per_reason(
    quarantined: DataFrame, sample_size: int = 20, seed: int = 7
) -> DataFrame:
    """Sample up to ``sample_size`` rows without replacement per ``dq_failures`` value, adding each group's size."""
    df = quarantined.drop("dq_status")
    group_sizes = df.groupBy("dq_failures").agg(F.count("*").alias("group_rows"))
    sampled = top_n_per_group(
        df.withColumn("lot", F.rand(seed)), ["dq_failures"], ["lot"], sample_size
    )
    return group_sizes.join(sampled.drop("lot", "rank"), "dq_failures")
