"""Iterative sigma clipping per group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.sources.scratch import materialize, materialize_with_metric

# Prevents rounding error from clipping a value exactly on the threshold, such as one outlier with 16 equal values.
_TOLERANCE_FACTOR = 1 + 1e-10


def sigma_clip(
    df: DataFrame, key_col: str, value_col: str, sigmas: float, max_passes: int
) -> DataFrame:
    """Iteratively drop values more than ``sigmas`` population standard deviations from the mean, per non-null key.

    Values must be finite. Returns ``value_count``, ``kept_count``, the number of ``passes`` that dropped values,
    ``kept_mean``, ``kept_min`` and ``kept_max``.

    The input is scanned once to build a histogram. A group's retained values always form an interval, so each pass only
    tightens the bounds and re-aggregates the histogram for groups whose minimum or maximum is still out of bounds.
    """
    histogram = materialize(
        df.dropna(subset=[key_col, value_col])
        .groupBy(key_col, F.col(value_col).alias("value"))
        .count()
    )
    summary = _compute_moments(
        histogram,
        key_col,
        histogram.groupBy(key_col).agg(
            F.sum("count").alias("value_count"),
            F.lit(0).alias("passes"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        ),
    )
    threshold = F.col("deviation") * (sigmas * _TOLERANCE_FACTOR)
    lower_bound = F.col("kept_mean") - threshold
    upper_bound = F.col("kept_mean") + threshold
    has_outliers = (F.col("kept_min") < lower_bound) | (F.col("kept_max") > upper_bound)
    for _ in range(max_passes):
        summary, unconverged_count = materialize_with_metric(
            summary, F.count_if(has_outliers)
        )
        if not unconverged_count:
            break
        new_intervals = summary.where(has_outliers).select(
            key_col,
            "value_count",
            (F.col("passes") + 1).alias("passes"),
            F.greatest(lower_bound, "kept_min").alias("low"),
            F.least(upper_bound, "kept_max").alias("high"),
        )
        summary = summary.where(~has_outliers).unionByName(
            _compute_moments(histogram, key_col, new_intervals)
        )
    return summary.select(
        key_col,
        "value_count",
        "kept_count",
        "passes",
        "kept_mean",
        "kept_min",
        "kept_max",
    )


def _compute_moments(
    histogram: DataFrame, key_col: str, intervals: DataFrame
) -> DataFrame:
    """Compute moments of the values in each group's interval, shifted by its lower bound for numerical stability."""

    def shifted_moment(power: int) -> Column:
        return F.expr(f"sum(count * pow(value - low, {power})) / sum(count)")

    return (
        histogram.join(intervals, key_col)
        .where("value BETWEEN low AND high")
        .groupBy(key_col, "value_count", "passes", "low")
        .agg(
            F.sum("count").alias("kept_count"),
            F.min("value").alias("kept_min"),
            F.max("value").alias("kept_max"),
            shifted_moment(1).alias("first"),
            shifted_moment(2).alias("second"),
        )
        .withColumns(
            {
                "kept_mean": F.expr("least(greatest(low + first, kept_min), kept_max)"),
                "deviation": F.expr("sqrt(greatest(second - first * first, 0D))"),
            }
        )
        .drop("low", "first", "second")
    )
