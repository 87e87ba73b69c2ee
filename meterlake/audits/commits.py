"""Audits of table commit history: latest write metrics, row volume drops, and table freshness."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.clock import elapsed_seconds_sql
from meterlake.operators.ordered import with_previous
from meterlake.sources.dataset import read_table

VERSIONS_PER_BLOCK = 65_536


def latest_commit_rows_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the output row counts of each table's latest commit and latest write."""
    return get_latest_commits(read_table(spark, data_dir, "table_history"))


def load_volume_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overwrites with less than half the rows of the previous write, which suggests a missing landing file."""
    return find_volume_drops(read_table(spark, data_dir, "table_history"))


def stale_silver_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fleets whose silver table is stale because bronze was loaded after the last silver write."""
    return find_stale_tables(
        read_table(spark, data_dir, "table_history"), "taxi_bronze", "taxi_silver"
    )


def rows_written() -> Column:
    """Parse a commit's ``numOutputRows`` metric as a bigint; null unless it is 1 to 18 ASCII digits."""
    raw_metric = F.try_element_at("operation_metrics", F.lit("numOutputRows"))
    return F.when(raw_metric.rlike(r"\A[0-9]{1,18}\z"), raw_metric.try_cast("bigint"))


def get_latest_commits(history: DataFrame) -> DataFrame:
    """Return one row per table with its latest commit and latest write, by commit version.

    If the latest write has no row count, the count is null; there is no fallback to an earlier write.
    """
    commit = F.struct(
        "commit_version", "operation_name", "commit_time", rows_written().alias("rows")
    )
    write_version = F.when(F.col("operation_name") == "WRITE", F.col("commit_version"))
    return (
        history.withColumn("commit", commit)
        .groupBy("table_name")
        .agg(
            F.max_by("commit", "commit_version").alias("latest"),
            F.max_by("commit", write_version).alias("write"),
        )
        .selectExpr(
            "table_name",
            "latest.commit_version AS latest_version",
            "latest.operation_name AS latest_operation",
            "latest.commit_time AS latest_time",
            "latest.rows AS latest_rows",
            "write.commit_version AS last_write_version",
            "write.rows AS last_write_rows",
        )
    )


def find_volume_drops(history: DataFrame, factor: int = 2) -> DataFrame:
    """Return writes whose row count times ``factor`` is below that of the table's previous write with a row count."""
    writes = (
        history.where(F.col("operation_name") == "WRITE")
        .select(
            "table_name",
            "commit_version",
            "commit_time",
            rows_written().alias("rows_written"),
        )
        .where(F.col("rows_written").isNotNull())
    )
    version_block = F.expr(f"commit_version div {VERSIONS_PER_BLOCK}")
    return (
        with_previous(
            writes, ["table_name"], "commit_version", ["rows_written"], version_block
        )
        .withColumn("previous_version", F.col("previous.commit_version"))
        .withColumn("previous_rows", F.col("previous.rows_written"))
        .drop("previous")
        .where(F.col("rows_written") * factor < F.col("previous_rows"))
    )


def find_stale_tables(history: DataFrame, source: str, target: str) -> DataFrame:
    """Return databases where the ``source`` table was written more recently than the downstream ``target`` table.

    Table names have the form ``DATABASE.TABLE``. ``target_written`` and ``seconds_behind`` are null if the history
    contains no write to the target.
    """
    table = F.substring_index("table_name", ".", -1)
    database = F.left("table_name", F.length("table_name") - F.length(table) - 1)
    return (
        history.where((F.col("operation_name") == "WRITE") & table.isin(source, target))
        .groupBy(database.alias("database_name"))
        .agg(
            F.max(F.when(table == source, F.col("commit_time"))).alias(
                "source_written"
            ),
            F.max(F.when(table == target, F.col("commit_time"))).alias(
                "target_written"
            ),
        )
        .where("target_written IS NULL OR target_written < source_written")
        .withColumn(
            "seconds_behind",
            F.expr(elapsed_seconds_sql("target_written", "source_written")),
        )
    )
