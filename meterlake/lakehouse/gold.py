"""Gold layer: business metrics as SQL views over silver, and incrementally maintained monthly totals."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.numbers import rounded_mean, rounded_mean_sql
from meterlake.lakehouse.layout import Lakehouse
from meterlake.sources.versions import VersionedTable
from meterlake.trips import MONTH

MONTHLY_VIEW = "monthly_average_total"
HOURLY_VIEW = "hourly_average_passengers"
MONTHLY_MEANS = "monthly_means"

log = logging.getLogger(__name__)


def publish_views(lake: Lakehouse, year: int, month: int) -> None:
    """Publish both business metrics as views over the registered silver table, so they reflect every load.

    The hourly view filters on the partition columns, so partition pruning limits the scan to its month.
    """
    monthly_sql = f"""
        SELECT pickup_year, pickup_month, {rounded_mean_sql("total_amount")} AS average_total_amount
        FROM {{silver}}
        GROUP BY ALL
        ORDER BY ALL
    """
    hourly_sql = f"""
        SELECT hour(pickup_datetime) AS pickup_hour, {rounded_mean_sql("passenger_count")} AS average_passenger_count
        FROM {{silver}}
        WHERE pickup_year = {year:d} AND pickup_month = {month:d}
        GROUP BY ALL
        ORDER BY ALL
    """
    lake.save_views({MONTHLY_VIEW: monthly_sql, HOURLY_VIEW: hourly_sql})


def store_monthly_means(lake: Lakehouse) -> int:
    """Materialize silver's mean amount per month as a gold table, so dashboards need not scan trips."""
    means_df = (
        lake.silver.read()
        .groupBy(*MONTH)
        .agg(rounded_mean("total_amount").alias("average_total_amount"))
    )
    return lake.gold_table(MONTHLY_MEANS).republish(means_df)


def get_dashboard_series(lake: Lakehouse) -> DataFrame:
    """Read both chart series from the views as ``view_name``, ``measure``, ``label`` and ``average``."""

    def read_series(
        view: str, measure: str, label_format: str, *label_columns: str
    ) -> DataFrame:
        return lake.spark.table(lake.catalog_name(view)).select(
            F.lit(view).alias("view_name"),
            F.lit(measure).alias("measure"),
            F.format_string(label_format, *label_columns).alias("label"),
            F.col(measure).alias("average"),
        )

    monthly_df = read_series(MONTHLY_VIEW, "average_total_amount", "%04d-%02d", *MONTH)
    return monthly_df.unionByName(
        read_series(HOURLY_VIEW, "average_passenger_count", "%02d", "pickup_hour")
    )


class MonthlyTotals:
    """Incremental counts and sums per month. Unlike means, these are additive, so earlier trips are never reread.

    Each batch is committed as one table version tagged with its batch ID. Applying and recording a batch is therefore
    atomic, and replayed batches are skipped. The write methods return whether the batch was applied.
    """

    def __init__(self, table: VersionedTable) -> None:
        self._table = table

    def add(self, batch_id: str, trips: DataFrame) -> bool:
        """Add a batch of silver trips, from any months, to the totals."""
        return self._apply(batch_id, trips, replaced="false")

    def replace_month(
        self, batch_id: str, trips: DataFrame, year: int, month: int
    ) -> bool:
        """Overwrite one month's totals using the silver ``trips`` for that month."""
        month_filter = f"pickup_year = {year:d} AND pickup_month = {month:d}"
        return self._apply(batch_id, trips.where(month_filter), replaced=month_filter)

    def averages(self) -> DataFrame:
        """Per month: ``trip_count``, ``amount_count`` and the unrounded ``average_total_amount``."""
        average = F.try_divide("amount_sum", "amount_count").alias(
            "average_total_amount"
        )
        return self._table.read().select(*MONTH, "trip_count", "amount_count", average)

    def _apply(self, batch_id: str, trips: DataFrame, replaced: str) -> bool:
        history = self._table.history()
        if any(version.load_id == batch_id for version in history):
            log.info("batch %s has been applied before", batch_id)
            return False
        subtotals_df = trips.select(
            *MONTH,
            F.lit(1).alias("trip_count"),
            F.col("total_amount").isNotNull().cast("int").alias("amount_count"),
            F.col("total_amount").alias("amount_sum"),
        )
        if history:
            subtotals_df = subtotals_df.unionByName(
                self._table.read().where(f"NOT ({replaced})")
            )
        sums = (
            F.sum(metric).alias(metric)
            for metric in ("trip_count", "amount_count", "amount_sum")
        )
        self._table.write(subtotals_df.groupBy(*MONTH).agg(*sums), batch_id)
        return True
