"""Idempotent ingestion: keep exactly one revision of each landing file per table, even if republished or redelivered.

Each row stores its source file name in ``source_table``. Each load writes a load record that identifies the revision
(the ``issue`` key) and the data files it was written to.
"""

import logging
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.lakehouse.bronze import to_bronze_rows
from meterlake.lakehouse.layout import Lakehouse
from meterlake.sources.landing import SOURCE_COLUMN, LandingFile
from meterlake.sources.tables import Append, Table, append_all

log = logging.getLogger(__name__)


def ingest_file(lake: Lakehouse, file: LandingFile) -> bool:
    """Load a file into bronze, silver and quarantine, replacing any previous revision, and return whether it was new.

    Previous rows are deleted from every monthly partition and from the archive. No other landing file is read.
    A first load has no revision to compare against, so its digest is computed during the bronze write.
    """
    raw_df = to_bronze_rows(file, lake.bronze_columns)
    if any(
        list_file_revisions(table, file.name)
        for table in (lake.bronze, lake.quarantine, lake.silver)
    ):
        bronze_df, revision = raw_df, file.issue()
    else:
        observed_file = file.observed()
        bronze_df = to_bronze_rows(observed_file, lake.bronze_columns)
        revision = cache(observed_file.issue)
    table_writes = [
        (lake.bronze, bronze_df),
        (lake.quarantine, lake.spec.failing(raw_df, SOURCE_COLUMN).hint("rebalance")),
        (lake.silver, lake.spec.passing(raw_df, SOURCE_COLUMN)),
    ]
    if lake.archive.exists() and list_file_revisions(lake.silver, file.name)[
        -1:
    ] not in ([], [revision]):
        table_writes.insert(0, (lake.archive, None))
    return write_file_revision(file.name, revision, table_writes)


def write_file_revision(
    file_name: str,
    revision: str | Callable[[], str],
    table_writes: Sequence[tuple[Table, DataFrame | None]],
) -> bool:
    """Replace a file's rows in each table, or delete them if given ``None``, and return whether any table was updated.

    All writes are staged before the first commit. Each table has its own load record, so a run interrupted between
    tables is completed by the next. If no table has loaded the file, ``revision`` may be a callable that is evaluated
    after staging.
    """
    appends = []
    for table, df in table_writes:
        previous_revisions = list_file_revisions(table, file_name)
        if previous_revisions[-1:] == [revision] or (df is None and not table.exists()):
            continue
        replace_condition = (
            F.col(SOURCE_COLUMN) == file_name
            if previous_revisions or df is None
            else None
        )
        metadata = {
            "files": [file_name],
            "issue": revision,
            "delivery": len(previous_revisions) + 1,
        }
        df = table.read().limit(0) if df is None else df
        appends.append(
            Append(
                table,
                df,
                f"{file_name}@{metadata['delivery']}",
                metadata,
                replace_condition,
                origin=file_name,
            )
        )
    append_all(appends)
    digest = revision() if callable(revision) else revision
    log.info(
        "issue %s of %s %s",
        digest,
        file_name,
        "has been stored" if appends else "was stored before",
    )
    return bool(appends)


def list_file_revisions(table: Table, file_name: str) -> list[str | None]:
    """List a file's revisions loaded into a table, oldest first. Other loaders record no revision, giving ``None``."""
    table.recover()
    load_records = [
        record for record in table.loads() if file_name in record.get("files", ())
    ]
    return [
        record.get("issue")
        for record in sorted(load_records, key=lambda record: record.get("delivery", 0))
    ]
