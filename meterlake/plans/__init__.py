"""End-to-end load plans. Each runs the lakehouse jobs in a sandbox lakehouse and reads back their output."""

from meterlake.plans.bronze_loads import (
    bronze_incremental_load,
    bronze_ingest,
    bronze_schema_replace,
    bronze_version_expiry,
    bronze_version_read,
    landing_month_range,
    landing_schema_gate,
)
from meterlake.plans.gold_loads import (
    gold_incremental_refresh,
    gold_star_schema,
    gold_views_publish,
)
from meterlake.plans.medallion import (
    lakehouse_format_migration,
    lakehouse_reopen,
    medallion_full_refresh,
    medallion_full_run,
    medallion_restart,
)
from meterlake.plans.silver_loads import (
    green_conform_lenient,
    lineitem_quality_split,
    quality_gate_publish,
    quarantine_ingest,
    silver_append_late_rows,
    silver_ingest,
    silver_month_replace,
)
from meterlake.plans.upkeep import (
    layer_reconciliation,
    quarantine_replay,
    silver_archive_strays,
    silver_deduplicate,
    silver_upsert_reissue,
)

__all__ = [
    "bronze_incremental_load",
    "bronze_ingest",
    "bronze_schema_replace",
    "bronze_version_expiry",
    "bronze_version_read",
    "gold_incremental_refresh",
    "gold_star_schema",
    "gold_views_publish",
    "green_conform_lenient",
    "lakehouse_format_migration",
    "lakehouse_reopen",
    "landing_month_range",
    "landing_schema_gate",
    "layer_reconciliation",
    "lineitem_quality_split",
    "medallion_full_refresh",
    "medallion_full_run",
    "medallion_restart",
    "quality_gate_publish",
    "quarantine_ingest",
    "quarantine_replay",
    "silver_append_late_rows",
    "silver_archive_strays",
    "silver_deduplicate",
    "silver_ingest",
    "silver_month_replace",
    "silver_upsert_reissue",
]
