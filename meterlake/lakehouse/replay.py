"""Replay quarantined rows: repair and revalidate them, then move the valid rows to silver."""

import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.quality import (
    UNCASTABLE_VALUE,
    QualitySpec,
    Rule,
    with_dq_text_labels,
)
from meterlake.sources.scratch import materialize_with_metric
from meterlake.sources.tables import Table

# SQL expressions over the original values: reorder swapped timestamps and set non-positive passenger counts to null.
TRIP_REPAIRS = {
    "pickup_datetime": "if(dropoff_datetime < pickup_datetime, dropoff_datetime, pickup_datetime)",
    "dropoff_datetime": "if(dropoff_datetime < pickup_datetime, pickup_datetime, dropoff_datetime)",
    "passenger_count": "if(passenger_count <= 0, NULL, passenger_count)",
}

# The original value is lost when a cast fails, so no repair can clear this failure reason.
_STILL_UNCASTABLE = Rule(
    UNCASTABLE_VALUE.reason,
    f"find_in_set('{UNCASTABLE_VALUE.reason}', old_failures) > 0",
)

log = logging.getLogger(__name__)


def revalidate(
    quarantined_df: DataFrame, spec: QualitySpec, repairs: Mapping[str, str]
) -> DataFrame:
    """Apply ``repairs`` and recompute ``dq_failures`` and ``dq_status``, keeping prior failures in ``old_failures``."""
    repaired_df = (
        quarantined_df.withColumns(
            {column: F.expr(expression) for column, expression in repairs.items()}
        )
        .withColumnRenamed("dq_failures", "old_failures")
        .drop("dq_status")
    )
    return with_dq_text_labels(repaired_df, [_STILL_UNCASTABLE, *spec.value_rules])


def replay_quarantine(
    spec: QualitySpec,
    silver: Table,
    quarantine: Table,
    repairs: Mapping[str, str] = TRIP_REPAIRS,
) -> DataFrame:
    """Move rows that pass :func:`revalidate` from quarantine to silver and return the validation results for all rows.

    The silver load receipt lists the source quarantine files. If a replay is interrupted before quarantine is
    rewritten, a retry does not duplicate their rows, even if other loads have appended to quarantine in the meantime.
    """
    silver.recover()
    quarantine.recover()
    if not quarantine.exists():
        return revalidate(
            with_dq_text_labels(
                silver.read().drop(*spec.partition_columns).limit(0), []
            ),
            spec,
            repairs,
        )
    quarantined_df = quarantine.read().withColumn("file", F.col("_metadata.file_name"))
    files = {path.rpartition("/")[2] for path in quarantined_df.inputFiles()}
    replayed_files = files & {
        file
        for receipt in silver.loads()
        for file in receipt.get("quarantine_files", ())
    }

    is_valid = F.col("dq_status") == "PASS"
    metrics = F.array(
        F.count_if(is_valid), F.count_if(F.col("dq_failures") != F.col("old_failures"))
    )
    result_df, (num_valid, num_changed) = materialize_with_metric(
        revalidate(quarantined_df, spec, repairs), metrics
    )
    if num_valid:
        valid_df = result_df.where(
            is_valid & ~F.col("file").isin(sorted(replayed_files))
        )
        valid_df = spec.with_month(
            valid_df.drop("file", "old_failures", "dq_failures", "dq_status")
        )
        silver.append_once(
            valid_df,
            f"replay-{uuid.uuid4().hex}",
            quarantine_files=sorted(files - replayed_files),
        )
    if num_changed:
        quarantine.rewrite(result_df.where(~is_valid).drop("file", "old_failures"))
    log.info("moved %d repaired rows from quarantine to silver", num_valid)
    return result_df.drop("file")
