"""Sandbox lakehouses that let the built-in queries run real jobs without modifying existing tables."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from typing import Any

from pyspark.sql import SparkSession

from meterlake.lakehouse.layout import Lakehouse, Settings
from meterlake.sources.scratch import scratch_folder, temporary_scratch

# Sandbox databases created by this process, oldest first.
_sandbox_databases: list[str] = []


def create_sandbox_lakehouse(
    spark: SparkSession, data_dir: str, registered: bool = False, **overrides: Any
) -> Lakehouse:
    """Create an empty lakehouse in shared scratch space, sourced from the ``SOURCE_YYYY_MM`` tables in ``data_dir``.

    If ``registered`` is true, tables get their usual names in a dedicated database. ``overrides`` apply to its settings.
    """
    settings = Settings(
        root=scratch_folder(spark, "lakehouse"),
        offer_folder=data_dir,
        offer_pattern="{source}_{year}_{month:02d}.parquet",
        database=f"meterlake_{uuid.uuid4().hex}" if registered else "",
    )
    if registered:
        _sandbox_databases.append(settings.database)
    return Lakehouse(spark, replace(settings, **overrides))


@contextmanager
def tidying_up(spark: SparkSession) -> Iterator[None]:
    """Clean up sandbox lakehouses and scratch tables created in a ``with`` block. Consume results before it exits."""
    initial_count = len(_sandbox_databases)
    with temporary_scratch(spark):
        try:
            yield
        finally:
            while len(_sandbox_databases) > initial_count:
                spark.sql(f"DROP DATABASE IF EXISTS {_sandbox_databases.pop()} CASCADE")
