"""Deduplicated trips table with one record per trip key, updated by upserts from republished months."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from meterlake.functions.clock import start_of_hour
from meterlake.functions.numbers import sum_or_zero
from meterlake.operators.keyed import deduplicate_by_key, merge
from meterlake.operators.lookup import Lookup
from meterlake.sources.scratch import materialize_with_metric
from meterlake.sources.tables import Table, list_files_containing
from meterlake.trips import MONTH, ROUTE, TRIP_KEY, pickup_month

TRIP_VALUE_COLUMNS = ("passenger_count", "total_amount")

# The trip key with its highest-cardinality column first, which makes sorting cheaper.
_SORT_KEY = ("pickup_datetime", "dropoff_datetime", *ROUTE, "vendor_id")

log = logging.getLogger(__name__)


class MergeCounts(NamedTuple):
    """Counts of the trips inserted and updated by a merge."""

    inserted: int
    updated: int


def deduplicate_trips(trips: DataFrame) -> DataFrame:
    """Deduplicate by trip key, keeping the record with the highest amount, then the highest passenger count.

    A trip is resent when a tip is added, so the highest amount is final. ``copies`` is the input record count per key.
    """
    deduped_df = deduplicate_by_key(
        trips, _SORT_KEY, ranking=("total_amount", "passenger_count")
    )
    return deduped_df.select(*TRIP_KEY, *TRIP_VALUE_COLUMNS, "copies")


def write_unique_trips(trips: DataFrame, table: Table) -> int:
    """Overwrite ``table`` with the deduplicated valid ``trips`` and return the number of duplicates removed.

    ``inserted_by`` and ``updated_by`` are null until a merge inserts or updates the trip. Trips are clustered by day
    so that corrections, which arrive day by day, rewrite few files.
    """
    observation = Observation()
    deduped_df = _rebalance_by_day(deduplicate_trips(trips)).observe(
        observation, sum_or_zero(F.col("copies") - 1).alias("removed")
    )
    null_load_id = F.lit(None).cast("string")
    output_df = deduped_df.select(
        "*",
        null_load_id.alias("inserted_by"),
        null_load_id.alias("updated_by"),
        *pickup_month()
    )
    table.overwrite(output_df)
    log.info("removed %d repeated records", observation.get["removed"])
    return observation.get["removed"]


def upsert_trips(trips: DataFrame, table: Table, load_id: str) -> MergeCounts:
    """Upsert valid ``trips`` into ``table``, updating changed trips and inserting new ones.

    Pickup time is part of the key, so only the month partitions in ``trips`` are read, and only existing trips in
    matching hours are shuffled. Only files containing an updated trip are rewritten; inserts go to new files. Both
    sides of the joins are unique by key, so there is no key skew.
    """
    table.recover()
    hour = start_of_hour("pickup_datetime").alias("hour")
    hours = Lookup.of(trips.select(hour).distinct())
    # One row per calendar month.
    months = hours.rows.select(*pickup_month("hour")).distinct().collect()
    pruned_df = table.read_with_file().where(table.in_partitions(months))
    candidates_df = hours.join_to(pruned_df.select("*", hour), ["hour"], "inner")

    is_insert = F.col("merge_action") == "inserted"
    is_update = F.col("merge_action") == "updated"
    changes_df = merge(
        candidates_df, deduplicate_trips(trips), _SORT_KEY, TRIP_VALUE_COLUMNS
    ).where(is_insert | is_update)
    changes_df, counts = materialize_with_metric(
        changes_df, F.array(F.count_if(is_insert), F.count_if(is_update))
    )
    if any(counts):
        files = list_files_containing(changes_df)
        existing_df = table.read_files(files).drop(*MONTH)
        merged_df = (
            merge(existing_df, changes_df, _SORT_KEY, TRIP_VALUE_COLUMNS)
            .withColumn(
                "inserted_by",
                F.when(is_insert, load_id).otherwise(F.col("inserted_by")),
            )
            .withColumn(
                "updated_by", F.when(is_update, load_id).otherwise(F.col("updated_by"))
            )
            .select(*existing_df.columns, *pickup_month())
        )
        with table.draft(_rebalance_by_day(merged_df)) as staged:
            table.swap_files(staged, files)
    log.info("%s inserted %d trips and updated %d", load_id, *counts)
    return MergeCounts(*counts)


def merge_action(load_id: str) -> Column:
    """Return the action applied to each stored trip by the latest merge, identified by ``load_id``."""
    return (
        F.when(F.col("inserted_by") == load_id, "inserted")
        .when(F.col("updated_by") == load_id, "updated")
        .otherwise("unchanged")
    )


def _rebalance_by_day(trips: DataFrame) -> DataFrame:
    """Rebalance by pickup date. Adaptive query execution splits any day that is too large for one file."""
    return (
        trips.withColumn("day", F.to_date("pickup_datetime"))
        .hint("rebalance", "day")
        .drop("day")
    )
