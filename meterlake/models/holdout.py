"""Time-based holdout evaluation: train on earlier trips and test on later ones, as in production."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import start_of_month
from meterlake.operators.ordered import running_totals

SCORE_BUCKETS = 4_096


def split_at_month(
    trips: DataFrame, year: int, month: int
) -> tuple[DataFrame, DataFrame]:
    """Split trips into those picked up before the given month and those picked up from its start onwards."""
    is_before_cutoff = F.col("pickup_datetime") < start_of_month(year, month)
    return trips.where(is_before_cutoff), trips.where(~is_before_cutoff)


def area_under_roc(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Compute the exact ROC AUC, counting ties as half. Return ``None`` unless both classes are present.

    Scores must lie between 0 and 1. They are ranked within narrow buckets, so only one row per bucket is collected.
    """
    counts_by_score = (
        df.groupBy(score_col)
        .agg(
            F.count_if(label_col).alias("hits"),
            F.count_if(~F.col(label_col)).alias("misses"),
        )
        .withColumn(
            "band", F.width_bucket(score_col, F.lit(0.0), F.lit(1.0), SCORE_BUCKETS)
        )
    )
    buckets = (
        running_totals(counts_by_score, ["band"], score_col, ["misses"])
        .groupBy("band")
        .agg(
            F.sum("hits"),
            F.sum("misses"),
            F.expr("sum(hits * (running_misses - misses / 2))"),
        )
    )
    total_positives = total_negatives = concordant_pairs = 0
    for _, positives, negatives, concordant_in_bucket in sorted(buckets.collect()):
        concordant_pairs += concordant_in_bucket + positives * total_negatives
        total_positives = total_positives + positives
        total_negatives = total_negatives + negatives
    return (
        concordant_pairs / (total_positives * total_negatives)
        if total_positives and total_negatives
        else None
    )
