"""Fast approximate reports with known error, computed from sketches and samples."""

from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.hashing import merge_bucket
from meterlake.functions.numbers import is_finite
from meterlake.operators.lookup import Lookup
from meterlake.operators.ordered import exact_quantiles, magnitude_block
from meterlake.reports.routes import filter_trips_with_route
from meterlake.sources.dataset import read_valid_trips
from meterlake.sources.scratch import scratch_folder
from meterlake.sources.tables import Table
from meterlake.trips import MONTH, ROUTE


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly quartiles and upper percentiles of the total amount, to complement the monthly average."""
    return amount_quantiles(read_valid_trips(spark, data_dir), (25, 50, 75, 90, 99))


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return routes that account for at least 1 in 400 trips, with approximate counts."""
    return frequent_routes(read_valid_trips(spark, data_dir, *ROUTE), min_share=1 / 400)


def sampled_monthly_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sample of silver stratified by month, and estimate the monthly average amount from it."""
    sample_table = Table(spark, scratch_folder(spark, "trip-sample"))
    strata = write_monthly_sample(read_valid_trips(spark, data_dir), sample_table)
    return estimate_from_sample(strata, sample_table.read())


def amount_quantiles(trips: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Compute discrete percentiles of the finite amounts, with one row per month and percentile.

    Amounts have low cardinality, so an exact histogram is smaller than one sketch per input partition. The histogram
    is sorted within range buckets, so no single task processes a whole month.
    """
    quantiles = {f"p{percent}": Fraction(percent, 100) for percent in percents}
    finite_df = trips.where(is_finite("total_amount"))
    wide_df = exact_quantiles(
        finite_df, MONTH, "total_amount", quantiles, magnitude_block("total_amount", 16)
    )
    by_percent = F.explode(
        F.map_from_arrays(F.lit(list(percents)), F.array(*quantiles))
    )
    long_df = wide_df.select(
        *MONTH,
        F.col("value_count").alias("amount_count"),
        by_percent.alias("percent", "amount"),
    )
    return long_df.select(
        *MONTH, F.col("percent").alias("quantile_percent"), "amount_count", "amount"
    )


def frequent_routes(trips: DataFrame, min_share: float) -> DataFrame:
    """Return every route with at least ``min_share`` of the trips, and none with less than half that share.

    A frequent-items sketch with ``m`` counters has an error of at most ``3.5 / m`` of all trips, regardless of route
    cardinality. Here the error is below ``min_share / 8``, and the reporting threshold is ``0.75 * min_share``.
    """
    num_counters = ceil(30 / min_share)
    num_candidates = ceil(2 / min_share)
    route_columns = (
        F.split("item", ">")[index].cast("long").alias(name)
        for index, name in enumerate(ROUTE)
    )
    return (
        filter_trips_with_route(trips)
        .select(F.concat_ws(">", *ROUTE).alias("route"), merge_bucket())
        .groupBy("merging_task")
        .agg(
            F.expr(f"approx_top_k_accumulate(route, {num_counters}) AS sketch"),
            F.count("*").alias("trips"),
        )
        .groupBy(F.col("trips") > 0)
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            F.sum("trips").alias("trips"),
        )
        .selectExpr("trips", f"inline(approx_top_k_estimate(sketch, {num_candidates}))")
        .where(F.col("count") >= F.col("trips") * (0.75 * min_share))
        .select(*route_columns, F.col("count").alias("estimated_trips"))
    )


def write_monthly_sample(
    trips: DataFrame,
    sample_table: Table,
    min_rate: float = 0.1,
    min_expected: int = 200,
    seed: int = 7,
) -> DataFrame:
    """Write a Bernoulli sample of trips with a finite amount, and return each month's trip count and sampling rate.

    Small months are sampled at a higher rate, up to 100%, to reach an expected sample size of ``min_expected``.
    """
    finite_df = trips.where(is_finite("total_amount"))
    rate = F.least(F.greatest(F.lit(min_rate), min_expected / F.count("*")), F.lit(1.0))
    strata = Lookup.of(
        finite_df.groupBy(*MONTH).agg(
            F.count("*").alias("trip_count"), rate.alias("sample_rate")
        )
    )
    sample_df = strata.join_to(finite_df.withColumn("lot", F.rand(seed)), MONTH).where(
        "lot < sample_rate"
    )
    sample_table.overwrite(sample_df.select(*trips.columns, "sample_rate"))
    return strata.rows


def estimate_from_sample(strata: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Add each month's ``sample_count`` and ``estimated_average`` to the result of :func:`write_monthly_sample`."""
    estimates = sample_df.groupBy(*MONTH).agg(
        F.count("*").alias("sample_count"),
        F.avg("total_amount").alias("estimated_average"),
    )
    return strata.join(estimates, list(MONTH), "left").fillna({"sample_count": 0})
