"""Count overlapping intervals with a sweep line over their endpoints, avoiding a self-join."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterlake.functions.clock import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    epoch_micros,
    from_epoch_micros,
)
from meterlake.functions.numbers import floor_div

_MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND
_BUCKET_MICROS = 60 * MICROS_PER_SECOND


def daily_peak_overlap(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Return the ``peak`` concurrency, earliest ``peak_time`` and ``active`` interval count per wall-clock ``day``.

    Intervals are half-open, ``[start, end)``, and are split at midnight so that days are independent. Events with the
    same timestamp are pre-aggregated before the shuffle, each one-minute bucket is swept separately, and only a day's
    bucket summaries are combined in one task. Every sort is therefore bounded by the time resolution, regardless of
    the number of intervals.
    """
    events = (
        _daily_boundary_events(
            df.where(F.col(start_col) < F.col(end_col)), start_col, end_col
        )
        .groupBy("instant")
        .agg(
            F.sum("change").alias("change"),
            F.count_if(F.col("change") > 0).alias("opened"),
        )
        .withColumn("stretch", floor_div("instant", _BUCKET_MICROS))
    )

    # Negate the running count so that the minimum struct is the highest count at its earliest timestamp.
    running_count = F.sum("change").over(_cumulative_window("stretch", "instant"))
    buckets = (
        events.withColumn("top", F.struct((-running_count).alias("depth"), "instant"))
        .groupBy("stretch")
        .agg(
            F.min("top").alias("top"),
            F.sum("change").alias("change"),
            F.sum("opened").alias("opened"),
        )
        .withColumn(
            "day",
            F.date_from_unix_date(
                floor_div("stretch", _MICROS_PER_DAY // _BUCKET_MICROS).cast("int")
            ),
        )
    )
    bucket_offset = F.sum("change").over(_cumulative_window("day", "stretch")) - F.col(
        "change"
    )
    return (
        buckets.withColumn(
            "top",
            F.struct(
                (F.col("top.depth") - bucket_offset).alias("depth"), "top.instant"
            ),
        )
        .groupBy("day")
        .agg(
            (-F.min("top").depth).alias("peak"),
            from_epoch_micros(F.min("top").instant).alias("peak_time"),
            F.sum("opened").alias("active"),
        )
    )


def _daily_boundary_events(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Emit a +1 event at each interval's start and at every midnight inside it, and a -1 event at its end.

    Counts reset each day, so no -1 event is needed at midnight.
    """
    return (
        df.select(
            epoch_micros(start_col).alias("opens"),
            (epoch_micros(end_col) - 1).alias("last"),
        )
        .select(
            "*",
            floor_div("opens", _MICROS_PER_DAY).alias("first_day"),
            floor_div("last", _MICROS_PER_DAY).alias("last_day"),
        )
        .selectExpr("*", "explode(sequence(first_day, last_day + 1)) AS day")
        .where(f"day <= last_day OR last + 1 < day * {_MICROS_PER_DAY}")
        .selectExpr(
            f"if(day <= last_day, greatest(opens, day * {_MICROS_PER_DAY}), last + 1) AS instant",
            "if(day <= last_day, 1, -1) AS change",
        )
    )


def _cumulative_window(partition_col: str, order_col: str) -> WindowSpec:
    return (
        Window.partitionBy(partition_col)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
