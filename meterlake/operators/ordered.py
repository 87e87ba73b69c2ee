"""Order-dependent operators that never sort a whole group in one task.

A plain window sends all rows of a key to one task. Here a group is split into *blocks* by an expression that is
non-decreasing in the sort order. Each block is sorted independently, and only one summary row per block is combined
across blocks.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.quoting import quoted_name
from meterlake.sources.scratch import materialize_with_metric

# A block is skewed if it holds more than this fraction of the average row count per shuffle partition.
SKEW_THRESHOLD = 0.25


def magnitude_block(value_sql: str, blocks_per_doubling: int = 256) -> Column:
    """Bucket finite numbers into a bounded number of log-scale blocks, each spanning a narrow relative range."""
    return F.expr(
        f"CAST(signum({value_sql}) * floor(log2(1 + abs(double({value_sql}))) * {blocks_per_doubling}) AS INT)"
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    weights: Sequence[str],
    block: Column | None = None,
) -> DataFrame:
    """Add ``running_W`` and ``total_W`` for each non-null weight ``W`` to rows unique by ``keys`` and ``order_col``.

    Omit ``block`` only when the number of rows per group is known to be bounded.
    """
    if block is None:
        group_window = Window.partitionBy(*keys)
        running_window = group_window.orderBy(order_col).rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.select(
            "*",
            *(
                F.sum(weight).over(running_window).alias(f"running_{weight}")
                for weight in weights
            ),
            *(
                F.sum(weight).over(group_window).alias(f"total_{weight}")
                for weight in weights
            ),
        )
    keyed_df = _with_block_key(df, keys, block)
    block_sums = keyed_df.groupBy("_block").agg(
        *(F.sum(weight).alias(weight) for weight in weights)
    )
    offsets = running_totals(
        block_sums, ["_block.key"], "_block.number", weights
    ).select(
        "_block",
        *(
            (F.col(f"running_{weight}") - F.col(weight)).alias(f"running_{weight}")
            for weight in weights
        ),
        *(f"total_{weight}" for weight in weights),
    )
    running_window = (
        Window.partitionBy("_block")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_cols = {
        f"running_{weight}": F.col(f"running_{weight}")
        + F.sum(weight).over(running_window)
        for weight in weights
    }
    # The window already requires a shuffle by block, so a shuffle hash join adds no shuffle and avoids a broadcast.
    return (
        keyed_df.join(offsets.hint("shuffle_hash"), "_block")
        .withColumns(running_cols)
        .drop("_block")
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    block: Column | None = None,
    weight: str | None = None,
    counted: bool = False,
) -> DataFrame:
    """Return each group's ``value_count`` and, per named quantile ``q``, the value at rank ``ceil(q * value_count)``.

    Null values are skipped. Equal values are counted before any shuffle, so only a histogram is sorted. ``weight``
    names a column of value frequencies. Set ``counted`` if the weighted rows already form that histogram.
    """
    non_null_df = df.where(F.col(value_col).isNotNull())
    if weight and counted:
        histogram = non_null_df.select(*keys, value_col, F.col(weight).alias("copies"))
        if block is not None:
            # The block sums and the block windows share this shuffle, and the block key is not shuffled as a column.
            histogram = histogram.repartition(_block_key(keys, block))
    else:
        frequency = F.sum(weight) if weight else F.count("*")
        histogram = non_null_df.groupBy(*keys, value_col).agg(frequency.alias("copies"))
    quantile_conditions = {
        name: F.col("running_copies") * fraction.denominator
        >= F.col("total_copies") * fraction.numerator
        for name, fraction in quantiles.items()
    }
    return (
        running_totals(histogram, keys, value_col, ["copies"], block)
        .groupBy(*keys)
        .agg(
            F.sum("copies").alias("value_count"),
            *(
                F.min(F.when(condition, F.col(value_col))).alias(name)
                for name, condition in quantile_conditions.items()
            ),
        )
    )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    lag_cols: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add the struct ``previous``: ``order_col`` and ``lag_cols`` of the group's preceding row, null for its first row.

    The first row of a block gets its value from a second window over only the first and last rows of every block.
    """
    previous = F.lag(F.struct(order_col, *lag_cols))
    block_window = Window.partitionBy(*keys, block).orderBy(order_col)
    lagged_df = df.withColumns(
        {
            "previous": previous.over(block_window),
            "_last": F.lead(order_col).over(block_window).isNull(),
        }
    )
    first_rows = (
        lagged_df.withColumn("_first", F.col("previous").isNull())
        .where("_first OR _last")
        .withColumn(
            "previous", previous.over(Window.partitionBy(*keys).orderBy(order_col))
        )
        .where("_first")
    )
    return (
        lagged_df.where(F.col("previous").isNotNull())
        .unionByName(first_rows.drop("_first"))
        .drop("_last")
    )


def with_next_marked(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    marker_col: str,
    block: Column,
    copies: str | None = None,
) -> DataFrame:
    """Add ``next_marked``, the ``order_col`` value of the next marked row in the group (a forward as-of join).

    Marked rows sort first on ties. Each block gets a sentinel row holding the first marked value from later blocks,
    so rows are shuffled once and each match is resolved within its own block.

    If ``copies`` is set, a new column of that name holds the number of identical rows each row represents.
    Deduplicating costs another shuffle, so it is done only when a block is skewed, to keep a heavily duplicated row
    from overloading one task.
    """

    def get_next_value(
        value: Column, partition_cols: Sequence[Column | str], *reverse_order: Column
    ) -> Column:
        lookahead_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*reverse_order)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.min(value).over(lookahead_window)

    marked_order = F.when(F.col(marker_col), F.col(order_col))
    # The sentinel copies an arbitrary row of its block, so the block number need not be shuffled as a column.
    sentinel_cols = [
        F.first(quoted_name(name)).alias(name) for name in df.drop(*keys).columns
    ]
    block_stats = (
        df.groupBy(*keys, block.alias("_block"))
        .agg(
            *sentinel_cols,
            F.min(marked_order).alias("_first"),
            F.count("*").alias("_size"),
        )
        .withColumn("_beyond", get_next_value(F.col("_first"), keys, F.desc("_block")))
        .drop("_block", "_first")
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_stats, is_skewed = materialize_with_metric(
        block_stats, F.max("_size") > F.sum("_size") / num_partitions * SKEW_THRESHOLD
    )
    if copies and is_skewed:
        df = df.groupBy(*map(quoted_name, df.columns)).agg(F.count("*").alias(copies))

    reverse_order = F.desc_nulls_last("_beyond"), F.desc(order_col), F.asc(marker_col)
    result_df = (
        df.unionByName(
            block_stats.where("_beyond IS NOT NULL").drop("_size"),
            allowMissingColumns=True,
        )
        .repartition(block, *keys)
        .withColumn(
            "next_marked",
            get_next_value(
                F.coalesce("_beyond", marked_order), [block, *keys], *reverse_order
            ),
        )
        .where("_beyond IS NULL")
        .drop("_beyond")
    )
    return (
        result_df.withColumn(copies, F.lit(1).cast("bigint"))
        if copies and not is_skewed
        else result_df
    )


def gaps(
    df: DataFrame, keys: Sequence[str], position_col: str, longer_than: int
) -> DataFrame:
    """Return each group's consecutive positions ``gap_start`` and ``gap_end`` that are more than ``longer_than`` apart.

    No such gap fits inside a block of that width, so each block is reduced to its min and max before the shuffle.
    """
    if longer_than < 1:
        raise ValueError("longer_than must be positive")
    block_bounds = (
        df.where(F.col(position_col).isNotNull())
        .groupBy(*keys, F.floor(F.col(position_col) / longer_than).alias("_block"))
        .agg(F.min(position_col).alias("gap_end"), F.max(position_col).alias("_last"))
    )
    gap_start = F.lag("_last").over(Window.partitionBy(*keys).orderBy("_block"))
    candidate_gaps = block_bounds.select(*keys, gap_start.alias("gap_start"), "gap_end")
    return candidate_gaps.where(F.col("gap_end") - F.col("gap_start") > longer_than)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with their 1-based ``rank``.

    Up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000), Spark applies the limit within every input
    partition as well, so at most ``n`` rows per group and partition are shuffled.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)


def _with_block_key(df: DataFrame, keys: Sequence[str], block: Column) -> DataFrame:
    return df.withColumn("_block", _block_key(keys, block))


def _block_key(keys: Sequence[str], block: Column) -> Column:
    """Build the block key. Struct fields compare null-safely, so it serves as both join key and window partition key."""
    return F.struct(F.struct(*keys).alias("key"), block.alias("number"))
