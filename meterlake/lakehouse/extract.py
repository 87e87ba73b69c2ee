"""Extract step: copy the publisher's monthly files into the landing folder."""

import logging
from collections.abc import Callable
from time import sleep, time_ns
from typing import Literal, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from meterlake.lakehouse.layout import Lakehouse
from meterlake.session import run_concurrently
from meterlake.sources.landing import SUFFIX, LandingFolder
from meterlake.sources.storage import Storage
from meterlake.sources.transfer import copy_parquet

Transfer = Callable[[SparkSession, str, str], str]
"""A function that copies a source file to a path under a new staging folder and returns that path."""

log = logging.getLogger(__name__)


class LandingResult(NamedTuple):
    """Extract result for one requested month. ``name`` is the landing file name without the suffix."""

    month: int
    name: str
    status: Literal["kept", "landed", "missing", "failed"]
    attempts: int = 0
    error: str | None = None


class NoFilesLandedError(FileNotFoundError):
    """Raised when every requested month is missing or has failed. ``landings`` holds the per-month results."""

    def __init__(self, results: list[LandingResult]) -> None:
        super().__init__(
            "; ".join(
                f"{result.name}: {result.error or 'not on offer'}" for result in results
            )
        )
        self.landings = results


def landing_name(source: str, year: int, month: int) -> str:
    """Return the landing file name for a month, without the suffix."""
    return f"{source}_{year}-{month:02d}"


def land_file(
    landing: LandingFolder,
    source_path: str,
    name: str,
    transfer: Transfer = copy_parquet,
) -> None:
    """Copy a source file into the landing folder byte for byte, moving any previous version to ``LANDING.replaced``.

    The copy is staged and renamed only when complete, so a partial file is never mistaken for a landed one.
    """
    storage = Storage(landing.spark)
    target_path = f"{landing.path}/{name}{SUFFIX}"
    staging_dir = storage.new_folder(landing.path, prefix="_incoming-")
    try:
        staged_path = transfer(landing.spark, source_path, staging_dir.path)
        if storage.exists(target_path):
            storage.move(
                target_path, f"{landing.path}.replaced/{time_ns()}/{name}{SUFFIX}"
            )
        storage.move(staged_path, target_path)
    finally:
        staging_dir.remove()


def land_months(
    lake: Lakehouse,
    year: int,
    first_month: int,
    last_month: int,
    source: str = "",
    again: bool = False,
    transfer: Transfer = copy_parquet,
) -> list[LandingResult]:
    """Land an inclusive range of months as ``SOURCE_YYYY-MM.parquet``, using the configured source by default.

    Existing files are left untouched unless ``again`` is set. A month is skipped if its source file is missing or all
    configured transfer attempts fail; :class:`NoFilesLandedError` is raised if that applies to every month. A reversed
    range is treated as empty.
    """
    if not all(type(value) is int for value in (year, first_month, last_month)):
        raise TypeError(
            f"year and months must be integers, got {year!r}, {first_month!r} and {last_month!r}"
        )
    settings = lake.settings
    storage = Storage(lake.spark)
    if not settings.offer_folder:
        raise ValueError(
            "set offer_folder to the folder that holds the published files"
        )
    source = source or settings.source
    existing_names = set() if again else set(lake.landing.names())

    def land_month(month: int) -> LandingResult:
        name = landing_name(source, year, month)
        source_file_name = settings.offer_pattern.format(
            source=source, year=year, month=month
        )
        source_path = f"{settings.offer_folder.rstrip('/')}/{source_file_name}"
        if name in existing_names:
            return LandingResult(month, name, "kept")
        if not storage.exists(source_path):
            return LandingResult(month, name, "missing")
        for attempt in range(1, settings.transfer_attempts + 1):
            sleep(settings.transfer_pause_seconds if attempt > 1 else 0)
            try:
                land_file(lake.landing, source_path, name, transfer)
                return LandingResult(month, name, "landed", attempt)
            except (OSError, Py4JJavaError, PySparkException) as error:
                reason = " ".join(str(error).splitlines()[:2])
                log.warning("attempt %d to land %s failed: %s", attempt, name, reason)
        return LandingResult(month, name, "failed", attempt, reason)

    results = run_concurrently(
        lake.spark, land_month, range(first_month, last_month + 1)
    )
    for result in results:
        log.info("%s%s: %s", result.name, SUFFIX, result.status)
    if results and all(result.status in ("missing", "failed") for result in results):
        raise NoFilesLandedError(results)
    return results
