"""Silver layer: conform and validate raw rows, write valid rows partitioned by month, and quarantine the rest."""

import logging
from collections.abc import Collection, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.clock import in_months
from meterlake.lakehouse.issues import write_file_revision
from meterlake.operators.quality import QualitySpec, fails_any_rule
from meterlake.session import run_concurrently
from meterlake.sources.landing import SOURCE_COLUMN, LandingFile
from meterlake.sources.literals import literal_table
from meterlake.sources.tables import Append, Table, append_all

log = logging.getLogger(__name__)


class SplitCounts(NamedTuple):
    """Counts of the rows in a load that were written to silver and that failed validation."""

    passed: int
    failed: int


class QualityCheckResult(NamedTuple):
    """A file's row counts and whether it met the quality threshold for publishing."""

    source_table: str
    row_count: int
    failed_rows: int
    published: bool


_CHECK_RESULT_SCHEMA = (
    "source_table string, row_count bigint, failed_rows bigint, published boolean"
)


def load_silver(
    raw_df: DataFrame, spec: QualitySpec, silver: Table, quarantine: Table
) -> SplitCounts:
    """Overwrite silver, and also quarantine if any row fails. A clean load keeps earlier failures for inspection.

    All rows are validated and the few failures staged first, so a value that fails the job does so before either
    table is modified. Silver is then written from a second scan of the same few columns, which is cheaper than
    caching the whole table. No shuffle is needed. If the job stops between the writes, a rerun restores consistency.
    """
    valid_df = spec.passing(raw_df)
    silver.require_fit(valid_df)
    with quarantine.overwriting_if_any(spec.failing(raw_df)) as num_failed:
        log.info("%d rows break a quality rule", num_failed)
        return SplitCounts(silver.overwrite(valid_df), num_failed)


def append_batches(
    batches: Mapping[str, DataFrame],
    spec: QualitySpec,
    silver: Table,
    quarantine: Table,
) -> SplitCounts:
    """Idempotently append raw batches, keyed by load ID, to silver and quarantine, and return the appended row counts.

    Valid rows are partitioned by event month, including late-arriving rows. Existing files are not modified.
    """
    quarantine_appends = [
        Append(quarantine, _repartition_failed_rows(spec.failing(df)), load_id)
        for load_id, df in batches.items()
    ]
    silver_appends = [
        Append(silver, spec.passing(df), load_id) for load_id, df in batches.items()
    ]
    counts = append_all([*quarantine_appends, *silver_appends])
    return SplitCounts(
        passed=sum(counts[len(quarantine_appends) :]),
        failed=sum(counts[: len(quarantine_appends)]),
    )


def append_files(
    raw_df: DataFrame,
    files: Collection[str],
    spec: QualitySpec,
    silver: Table,
    quarantine: Table,
    load_id: str,
    feed: str | None = None,
) -> SplitCounts:
    """Append raw rows from landing ``files``, identified by ``source_table``, skipping files that are already loaded.

    Every loader lists its files in its receipts, so a file is skipped regardless of which loader ingested it. A stream
    passes its ``feed`` to ignore its own receipts, because earlier batches may contain other parts of the same file.
    """
    new_in_silver = set(files) - silver.loaded_files(ignoring_feed=feed)
    new_in_quarantine = new_in_silver - quarantine.loaded_files(ignoring_feed=feed)
    if not new_in_silver:
        log.info("silver already holds %s", ", ".join(files))
        return SplitCounts(0, 0)

    def filter_by_source(file_names: set[str]) -> DataFrame:
        return raw_df.where(F.col(SOURCE_COLUMN).isin(sorted(file_names)))

    metadata = {"files": sorted(new_in_silver), "feed": feed or ""}
    quarantine_append = Append(
        quarantine,
        _repartition_failed_rows(spec.failing(filter_by_source(new_in_quarantine))),
        load_id,
        metadata,
    )
    num_failed, num_passed = append_all(
        [
            quarantine_append,
            Append(
                silver, spec.passing(filter_by_source(new_in_silver)), load_id, metadata
            ),
        ]
    )
    return SplitCounts(num_passed, num_failed)


def replace_month(
    raw_df: DataFrame, spec: QualitySpec, silver: Table, year: int, month: int
) -> int:
    """Overwrite one monthly silver partition with that month's valid rows from ``raw_df``, even if there are none.

    Rows from other months are ignored, and other partitions are not modified.
    """
    if not 1 <= month <= 12:
        raise ValueError(f"there is no month {month}")
    return silver.overwrite_partition(
        spec.passing(raw_df).where(in_months(spec.time_column, year, month)),
        (year, month),
    )


def check_quality(
    file: LandingFile, spec: QualitySpec, max_failure_rate: Fraction
) -> QualityCheckResult:
    """Validate a file and mark it publishable if the fraction of failed rows is at most ``max_failure_rate``."""
    row_count, failed_rows = (
        spec.conform(file.read())
        .agg(F.count("*"), F.count_if(fails_any_rule(spec.rules)))
        .first()
    )
    return QualityCheckResult(
        file.name, row_count, failed_rows, failed_rows <= row_count * max_failure_rate
    )


def publish_passing_files(
    files: Sequence[LandingFile],
    spec: QualitySpec,
    silver: Table,
    quarantine: Table,
    audit_table: Table,
    max_failure_rate: Fraction = Fraction(1, 10),
) -> list[QualityCheckResult]:
    """Audit all files, then publish to silver only those whose row failure rate is at most ``max_failure_rate``.

    A higher rate suggests a defect that may also have corrupted the passing rows. Failed rows from all files go to
    quarantine, and both tables keep each row's ``source_table``. Reprocessing an unchanged file adds nothing, while a
    corrected file replaces the audit result, quarantined rows and any published trips of its previous revision.
    """
    spark = silver.spark
    results = run_concurrently(
        spark, lambda file: check_quality(file, spec, max_failure_rate), files
    )
    for file, result, revision in zip(
        files, results, run_concurrently(spark, LandingFile.issue, files)
    ):
        log.info("%s", result)
        raw_df = file.read_with_source()
        writes = [
            (quarantine, _repartition_failed_rows(spec.failing(raw_df, SOURCE_COLUMN))),
            (silver, spec.passing(raw_df, SOURCE_COLUMN) if result.published else None),
            (audit_table, literal_table(spark, [result], _CHECK_RESULT_SCHEMA)),
        ]
        write_file_revision(file.name, revision, writes)
    return results


def _repartition_failed_rows(failed_df: DataFrame) -> DataFrame:
    """Rebalance failed rows. Each task produces only a few, so a small shuffle avoids one tiny file per task."""
    return failed_df.hint("rebalance")
