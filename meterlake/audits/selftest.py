"""Pre-load self-test that checks the quality rules assign the expected labels to known test cases.

The cases are evaluated at every pickup time in the data because timestamp arithmetic can fail silently: a session
time zone or a time-zone-aware column can make a valid trip fail around a daylight saving time transition.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.operators.quality import QualitySpec, aggregate_by_dq_label
from meterlake.sources.dataset import read_raw_trips
from meterlake.sources.literals import literal_rows
from meterlake.trips import YELLOW_SPEC

TEST_CASE_SCHEMA = """
    case_number int, total_amount double, passenger_count int, pickup_minutes int, dropoff_minutes int, expected string
"""

# One valid trip, then one violation per rule. Times are minute offsets from the pickup under test; None means null.
TEST_CASES = (
    (1, 10.0, 1, 0, 15, ""),
    (2, -5.0, 1, 0, 15, "invalid_total_amount"),
    (3, 10.0, 0, 0, 15, "invalid_passenger_count"),
    (4, 10.0, 1, None, 15, "null_pickup_datetime"),
    (5, 10.0, 1, 0, None, "null_dropoff_datetime"),
    (6, 10.0, 1, 0, -5, "invalid_trip_duration"),
    (7, 10.0, 1, 0, 2 * 24 * 60, "trip_duration_too_long"),
)


class RuleSelfTestError(RuntimeError):
    """Raised when the rules assign an unexpected label to a test case."""


def quality_rule_selftest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels assigned to the seven test cases when evaluated at every pickup time in bronze."""
    return evaluate_test_cases(read_raw_trips(spark, data_dir), YELLOW_SPEC).drop(
        "expected"
    )


def evaluate_test_cases(raw_df: DataFrame, spec: QualitySpec) -> DataFrame:
    """Count pickups per test case and actual label, alongside the ``expected`` label.

    Each distinct pickup time is counted first and evaluated once, so the work scales with the time range rather than
    the number of trips.
    """
    pickup_counts_df = (
        spec.conform(raw_df)
        .where(F.col("pickup_datetime").isNotNull())
        .groupBy("pickup_datetime")
        .count()
    )
    cases_df = pickup_counts_df.select(
        "*", F.inline(literal_rows(TEST_CASES, TEST_CASE_SCHEMA))
    ).withColumns(
        {
            "pickup_datetime": _add_minutes_to_pickup("pickup_minutes"),
            "dropoff_datetime": _add_minutes_to_pickup("dropoff_minutes"),
        }
    )
    row_count = F.sum("count").alias("row_count")
    labels_df = aggregate_by_dq_label(
        cases_df, spec.value_rules, ["case_number", "expected"], row_count
    )
    return labels_df.select(
        "case_number", "expected", "dq_failures", "dq_status", "row_count"
    )


def validate_rules(raw_df: DataFrame, spec: QualitySpec) -> None:
    """Raise :class:`RuleSelfTestError` if any test case is mislabelled at any pickup time in ``raw_df``."""
    if (
        mismatch := evaluate_test_cases(raw_df, spec)
        .where("dq_failures != expected")
        .first()
    ):
        raise RuleSelfTestError(
            f"case {mismatch.case_number} got {mismatch.dq_failures!r} instead of {mismatch.expected!r}"
        )


def _add_minutes_to_pickup(minutes_column: str) -> Column:
    return F.expr(
        f"if({minutes_column} = 0, pickup_datetime, pickup_datetime + INTERVAL 1 MINUTE * {minutes_column})"
    )
