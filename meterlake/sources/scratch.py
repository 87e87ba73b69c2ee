"""Scratch space in the cluster's shared checkpoint directory, where intermediate results survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from meterlake.sources.storage import Storage

# Stack of directories for the active temporary_scratch contexts, innermost last.
_temporary_folders: list[str] = []


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A path of its own below ``spark.checkpoint.dir``. Only a local session may leave that setting out."""
    parent = _temporary_folders[-1] if _temporary_folders else _scratch_root(spark)
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


def session_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a session-scoped :func:`scratch_folder` that :func:`temporary_scratch` does not clean up."""
    return f"{_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect this process's scratch writes to a temporary directory that is deleted on exit.

    Outside this context, scratch tables are retained because DataFrames that read them may be evaluated at any time.
    """
    temp_dir = Storage(spark).new_folder(_scratch_root(spark), prefix="run-")
    _temporary_folders.append(temp_dir.path)
    try:
        yield
    finally:
        _temporary_folders.pop()
        temp_dir.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, truncating its lineage.

    Unlike a checkpoint, a table gives the optimizer accurate size statistics. The broadcast threshold is then compared
    with the actual size, and size estimates do not compound across loop iterations.
    """
    path = scratch_folder(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_metric(df: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Run :func:`materialize` and also return an aggregate metric observed during the same write."""
    observation = Observation()
    materialized_df = materialize(df.observe(observation, metric.alias("figure")))
    return materialized_df, observation.get["figure"]


def _scratch_root(spark: SparkSession) -> str:
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return f"{checkpoint_dir.rstrip('/')}/meterlake"
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_folder()


@cache
def _local_folder() -> str:
    return tempfile.mkdtemp(prefix="meterlake-")
