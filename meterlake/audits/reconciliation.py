"""Load reconciliation: detect lost or duplicated rows by checking that the outputs sum to bronze for each month."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.numbers import to_cents, sum_or_zero
from meterlake.operators.schemas import union_with_label
from meterlake.trips import MONTH, pickup_month


def reconcile(bronze: DataFrame, outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts and amounts per pickup month for bronze and each output, and whether they are ``balanced``.

    All tables need ``pickup_datetime`` and ``total_amount``. Amounts are summed as integer cents, so the comparison is
    exact regardless of summation order.
    """
    layers = {"bronze": bronze, **outputs}
    metrics = {"rows": F.lit(1), "cents": F.col("cents")}
    agg_exprs = (
        sum_or_zero(F.when(F.col("layer") == layer, value)).alias(f"{layer}_{unit}")
        for unit, value in metrics.items()
        for layer in layers
    )
    is_balanced = " AND ".join(
        f"bronze_{unit} = {' + '.join(f'{name}_{unit}' for name in outputs)}"
        for unit in metrics
    )
    return (
        union_with_label(
            layers, "layer", *pickup_month(), to_cents("total_amount").alias("cents")
        )
        .groupBy(*MONTH)
        .agg(*agg_exprs)
        .withColumn("balanced", F.expr(is_balanced))
    )
