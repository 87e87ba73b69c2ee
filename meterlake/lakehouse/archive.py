"""Archive trips with incorrect timestamps outside the reporting period, removing them from silver and its reports."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.sources.tables import Table
from meterlake.trips import MONTH


def archive_out_of_period_trips(
    silver: Table, archive: Table, year: int, first_month: int, last_month: int
) -> int:
    """Move partitions outside the reporting period from silver to the archive and return the archived row count.

    In-period partitions are neither read nor written. Rows are dropped from silver only after they are archived. The
    archive records each row's ``silver_file``, so a restarted run can skip files it has already archived. A rebuilt
    silver contains all out-of-period rows again, so rows from a new ``silver_build`` replace the previous build's.
    """
    if not 1 <= first_month <= last_month <= 12:
        raise ValueError(
            f"months {first_month} to {last_month} are not a reporting period"
        )
    silver.recover()
    archive.recover()
    in_period = (F.col("pickup_year") == year) & F.col("pickup_month").between(
        first_month, last_month
    )
    lineage_columns = {
        "silver_build": F.lit(silver.build_id()),
        "silver_file": F.col("_metadata.file_name"),
    }
    out_of_period_df = silver.read().where(~in_period).withColumns(lineage_columns)
    # Collects only one row per calendar month.
    out_of_period_months = [
        tuple(month) for month in out_of_period_df.select(*MONTH).distinct().collect()
    ]
    archive_df = archive.read_or_empty(out_of_period_df.schema)
    if not archive_df.where(F.col("silver_build") != silver.build_id()).isEmpty():
        archived_count = archive.rewrite(out_of_period_df)
    elif out_of_period_months or not archive.exists():
        archived_files_df = (
            archive_df.where(archive.in_partitions(out_of_period_months))
            .select(*MONTH, "silver_file")
            .distinct()
        )
        archived_count = archive.append_once(
            out_of_period_df.join(
                archived_files_df, archived_files_df.columns, "left_anti"
            ),
            f"strays-{uuid.uuid4().hex}",
        )
    else:
        return 0
    silver.drop_partitions(out_of_period_months)
    return archived_count


def get_archive_only_trips(silver: Table, archive: Table) -> DataFrame:
    """Return archived trips that are not in silver. Empty if silver has been rebuilt since they were archived."""
    return archive.read().where(F.col("silver_build") == silver.build_id())
