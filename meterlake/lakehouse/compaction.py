"""Compact the small files that frequent loads and late-arriving trips leave in a table's monthly partitions."""

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.numbers import finite_or_null
from meterlake.operators.keyed import require_same_rows
from meterlake.sources.scratch import materialize
from meterlake.sources.tables import Table

# Sized to fit one Parquet row group and one read task.
TARGET_FILE_BYTES = 128 << 20

log = logging.getLogger(__name__)


def summarize_file_layout(table: Table, *extra_sums: Column) -> DataFrame:
    """Return ``row_count``, ``file_count``, ``file_bytes`` and any ``extra_sums`` for each partition."""
    partition_columns = table.partition_by
    file_stats_df = (
        table.read()
        .groupBy(*partition_columns, "_metadata.file_name")
        .agg(
            F.count("*").alias("row_count"),
            F.lit(1).alias("file_count"),
            F.max("_metadata.file_size").alias("file_bytes"),
            *extra_sums,
        )
    )
    return file_stats_df.groupBy(*partition_columns).agg(
        *(
            F.sum(metric).alias(metric)
            for metric in file_stats_df.columns[len(partition_columns) + 1 :]
        )
    )


def compact(table: Table, target_file_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact partitions into files of roughly the target size and return the number of rows rewritten.

    A partition is rewritten only if that at least halves its file count, so a few late-arriving trips do not trigger
    a rewrite of a compacted partition. There is no shuffle: each output file is written by one task that reads a subset
    of the old files. New partitions are verified against the old by row count and checksum, then each is swapped in
    with a directory rename. An interrupted run loses no data and is completed by the next run.
    """
    table.recover()
    # Only one row per calendar month, so it is safe to collect.
    layout_df = summarize_file_layout(table).withColumn(
        "needed", F.ceil(F.col("file_bytes") / target_file_bytes)
    )
    fragmented_partitions = (
        layout_df.where("file_count >= 2 * needed")
        .select(*table.partition_by, "needed")
        .collect()
    )
    if not (
        target_file_counts := {
            tuple(partition): num_files
            for *partition, num_files in fragmented_partitions
        }
    ):
        return 0

    existing_df = table.read()
    coalesced_dfs = [
        existing_df.where(table.in_partitions([partition])).coalesce(num_files)
        for partition, num_files in target_file_counts.items()
    ]
    with replace(table, rebalance=False).draft(*coalesced_dfs) as staged:
        require_same_rows(
            existing_df.where(table.in_partitions(target_file_counts)),
            staged.stored.read(),
            f"compacting {table.path}",
        )
        table.swap_partitions(staged, target_file_counts)
    log.info(
        "compacted %d months with %d rows in %s",
        len(target_file_counts),
        staged.row_count,
        table.name or table.path,
    )
    return staged.row_count


def compact_and_report(
    silver: Table, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """:func:`compact` silver and report each month's row count, finite amount sum, and file counts before and after."""
    partition_columns = list(silver.partition_by)
    before_df = materialize(
        summarize_file_layout(silver).select(
            *partition_columns, F.col("file_count").alias("files_before")
        )
    )
    compact(silver, target_file_bytes)
    return (
        summarize_file_layout(
            silver, F.sum(finite_or_null("total_amount")).alias("amount_sum")
        )
        .join(before_df, partition_columns)
        .select(
            *partition_columns,
            "row_count",
            "amount_sum",
            "files_before",
            F.col("file_count").alias("files_after"),
        )
    )
