"""Entry point for running lakehouse tasks by name from a scheduler or the command line."""

import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame

from meterlake.audits.failures import (
    SEGMENT_COLUMNS,
    flag_daily_failure_spikes,
    find_root_causes,
    build_vendor_scorecard,
)
from meterlake.audits.reconciliation import reconcile
from meterlake.audits.rules import count_rule_failures
from meterlake.audits.selftest import validate_rules
from meterlake.lakehouse import (
    archive,
    bronze,
    compaction,
    extract,
    gold,
    issues,
    replay,
    silver,
    unique_trips,
)
from meterlake.lakehouse.layout import Lakehouse
from meterlake.session import run_concurrently
from meterlake.sources.landing import SOURCE_COLUMN, LandingFile
from meterlake.sources.literals import literal_table
from meterlake.streaming.ingest import start_bronze_stream, start_silver_stream
from meterlake.trips import ROUTE

log = logging.getLogger(__name__)


class UsageError(ValueError):
    """Raised when the task name or its arguments are missing or invalid."""


def _extract(
    lake: Lakehouse, year: int, first_month: int, last_month: int
) -> list[extract.LandingResult]:
    """Fetch the published files for a range of months into the landing zone."""
    return extract.land_months(lake, year, first_month, last_month)


def _reland(lake: Lakehouse, year: int, month: int) -> list[extract.LandingResult]:
    """Fetch a republished month, overwriting its existing landing file."""
    return extract.land_months(lake, year, month, month, again=True)


def _bronze(lake: Lakehouse) -> int:
    """Rebuild bronze from all landing files."""
    return bronze.load_bronze(lake.landing, lake.bronze)


def _silver(lake: Lakehouse) -> silver.SplitCounts:
    """Rebuild silver and quarantine from bronze."""
    files = lake.bronze.loaded_files()
    counts = silver.load_silver(
        lake.bronze.read(), lake.spec, lake.silver, lake.quarantine
    )
    lake.silver.record_load("bronze", counts.passed, files=sorted(files))
    return counts


def _load(
    lake: Lakehouse, year: int, first_month: int, last_month: int
) -> silver.SplitCounts:
    """Run Extract, Bronze and Silver in order. A rerun reuses existing landing files and an up-to-date bronze table."""
    _extract(lake, year, first_month, last_month)
    if bronze.is_current(lake.landing, lake.bronze):
        log.info("bronze already holds exactly the landed files")
        lake.bronze.register()
    else:
        _bronze(lake)
    return _silver(lake)


def _gold(lake: Lakehouse, year: int, month: int) -> DataFrame:
    """Publish the monthly view and the hourly view for one month, and return their results."""
    gold.publish_views(lake, year, month)
    return gold.get_dashboard_series(lake).orderBy("view_name", "label")


def _bronze_append(lake: Lakehouse) -> dict[str, int]:
    """Append new landing files to bronze, tagging each row with its source file."""
    return bronze.load_new_files(lake.landing, lake.bronze, lake.bronze_columns)


def _stream(lake: Lakehouse) -> None:
    """Stream files that landed since the last streaming run into bronze, then into silver and quarantine."""
    if lake.bronze.exists() and SOURCE_COLUMN not in lake.bronze.schema().names:
        raise UsageError(
            "bronze was built by a full load, so a stream cannot tell which of its rows silver has"
        )
    start_bronze_stream(lake).awaitTermination()
    if lake.bronze.exists():
        start_silver_stream(lake.bronze.read_stream(), lake).awaitTermination()


def _append(lake: Lakehouse, year: int, month: int) -> silver.SplitCounts:
    """Append one landing file to silver and quarantine, unless it is already loaded."""
    file = _open_landing_file(lake, year, month)
    return silver.append_files(
        file.read_with_source(),
        [file.name],
        lake.spec,
        lake.silver,
        lake.quarantine,
        file.name,
    )


def _deliver(lake: Lakehouse, year: int, month: int) -> bool:
    """Load one landing file into all three layers, tagging rows with its name and replacing any earlier version."""
    return issues.ingest_file(lake, _open_landing_file(lake, year, month))


def _publish(lake: Lakehouse, year: int, month: int) -> silver.QualityCheckResult:
    """Append one landing file to silver if at most 10% of its rows fail validation, tagging rows with its name."""
    files = [_open_landing_file(lake, year, month)]
    verdicts_table = lake.audit_table("quality_verdicts")
    return silver.publish_passing_files(
        files, lake.spec, lake.silver, lake.quarantine, verdicts_table
    )[0]


def _replace(lake: Lakehouse, year: int, month: int) -> int:
    """Overwrite one month of silver from that month's landing file."""
    return silver.replace_month(
        _open_landing_file(lake, year, month).read(),
        lake.spec,
        lake.silver,
        year,
        month,
    )


def _deduplicate(lake: Lakehouse) -> int:
    """Rebuild the deduplicated trips table from bronze."""
    return unique_trips.write_unique_trips(
        lake.spec.passing(lake.bronze.read(), *ROUTE), lake.unique_trips
    )


def _merge(lake: Lakehouse, year: int, month: int) -> unique_trips.MergeCounts:
    """Upsert one landing file into the deduplicated trips table."""
    file = _open_landing_file(lake, year, month)
    return unique_trips.upsert_trips(
        lake.spec.passing(file.read(), *ROUTE), lake.unique_trips, file.name
    )


def _replay(lake: Lakehouse) -> None:
    """Move repairable rows from quarantine into silver."""
    replay.replay_quarantine(lake.spec, lake.silver, lake.quarantine)


def _compact(lake: Lakehouse) -> int:
    """Compact the small files in each monthly partition of silver."""
    return compaction.compact(lake.silver)


def _archive(lake: Lakehouse, year: int, first_month: int, last_month: int) -> int:
    """Move the months outside a reporting period from silver to the archive."""
    return archive.archive_out_of_period_trips(
        lake.silver, lake.archive, year, first_month, last_month
    )


def _check_rules(lake: Lakehouse) -> None:
    """Fail if the quality rules misclassify a known test case at any pickup time in bronze."""
    validate_rules(lake.bronze.read(), lake.spec)


def _audit(lake: Lakehouse) -> None:
    """Write and register audit tables of bronze quality failures by rule, vendor, day and segment."""
    bronze_df = lake.bronze.read()
    reports = {
        "quality_rule_counts": count_rule_failures(bronze_df, lake.spec),
        "vendor_quality_scorecard": build_vendor_scorecard(bronze_df, lake.spec),
        "daily_quality_alerts": flag_daily_failure_spikes(bronze_df, lake.spec),
        "quarantine_root_causes": find_root_causes(
            bronze_df, lake.spec, SEGMENT_COLUMNS
        ),
    }
    run_concurrently(
        lake.spark,
        lambda name: lake.audit_table(name).overwrite(reports[name]),
        reports,
    )


def _reconcile(lake: Lakehouse) -> DataFrame:
    """Write a monthly reconciliation of row counts and amounts in silver, quarantine and the archive against bronze."""
    bronze_df = lake.spec.conform(lake.bronze.read())
    downstream_dfs = {
        name: getattr(lake, name).read_or_empty(bronze_df.schema)
        for name in ("silver", "quarantine", "archive")
    }
    if lake.archive.exists():
        downstream_dfs["archive"] = archive.get_archive_only_trips(
            lake.silver, lake.archive
        )
    reconciliation_table = lake.audit_table("layer_reconciliation")
    reconciliation_table.overwrite(reconcile(bronze_df, downstream_dfs))
    return reconciliation_table.read()


def _expired(lake: Lakehouse) -> DataFrame:
    """List folders of replaced data that are past the configured retention period and can be deleted."""
    cutoff = datetime.now(UTC) - timedelta(days=lake.settings.replaced_days)
    folders = [
        (table.path, folder)
        for table in lake.stored_tables()
        for folder in table.replaced_before(cutoff)
    ]
    return literal_table(lake.spark, folders, "table_path string, folder string")


def _open_landing_file(lake: Lakehouse, year: int, month: int) -> LandingFile:
    return lake.landing.open([extract.landing_name(lake.settings.source, year, month)])[
        0
    ]


TASKS: dict[str, Callable[..., Any]] = {
    "Extract": _extract,
    "Reland": _reland,
    "Bronze": _bronze,
    "Silver": _silver,
    "Load": _load,
    "Gold": _gold,
    "BronzeAppend": _bronze_append,
    "Stream": _stream,
    "Append": _append,
    "Deliver": _deliver,
    "Publish": _publish,
    "Replace": _replace,
    "Deduplicate": _deduplicate,
    "Merge": _merge,
    "Replay": _replay,
    "Compact": _compact,
    "Archive": _archive,
    "CheckRules": _check_rules,
    "Audit": _audit,
    "Reconcile": _reconcile,
    "Expired": _expired,
}


def usage(task_name: str) -> str:
    """Return the usage string for a task, such as ``Gold YEAR MONTH``."""
    _, *parameters = inspect.signature(TASKS[task_name]).parameters
    return " ".join([task_name, *map(str.upper, parameters)])


def parse_task(argv: Sequence[str]) -> Callable[[Lakehouse], Any]:
    """Parse a task name and arguments into a callable that takes a lakehouse, or raise :class:`UsageError`."""
    if not argv or argv[0] not in TASKS:
        message = f"unknown task {argv[0]!r}" if argv else "no task given"
        raise UsageError(f"{message}; choose from {', '.join(TASKS)}")
    task_name, *raw_args = argv
    try:
        task_args = [int(str(arg)) for arg in raw_args]
        inspect.signature(TASKS[task_name]).bind(None, *task_args)
    except (TypeError, ValueError):
        raise UsageError(
            f"expected {usage(task_name)}, where every argument is an integer"
        ) from None
    return lambda lake: TASKS[task_name](lake, *task_args)


def run_task(lake: Lakehouse, *argv: str) -> Any:
    """Run a task, such as ``run_task(lake, "Extract", "2023", "1", "5")``, and return its result."""
    return parse_task(argv)(lake)
