"""Concurrency and configuration helpers for a caller-managed SparkSession."""

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")

_defaults_lock = threading.Lock()
_defaults_ref_counts: Counter[tuple[SparkSession, str]] = Counter()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group and return results in input order."""
    items = list(items)
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        # Each call needs its own copy of the local properties because Spark mutates them during query execution.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def default_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Apply a default for an unset config key, and unset it when the last overlapping context exits."""
    ref_key = (spark, key)
    with _defaults_lock:
        owns_setting = (
            ref_key in _defaults_ref_counts or spark.conf.get(key, None) is None
        )
        if owns_setting:
            spark.conf.set(key, value)
            _defaults_ref_counts[ref_key] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _defaults_lock:
                _defaults_ref_counts[ref_key] -= 1
                if not _defaults_ref_counts[ref_key]:
                    del _defaults_ref_counts[ref_key]
                    spark.conf.unset(key)
