"""Data-quality audits. Each query reads a data directory and applies a DataFrame transformation from its module."""

from meterlake.audits.amounts import (
    monthly_amount_drift,
    zone_amount_clipping,
    zone_amount_outliers,
)
from meterlake.audits.billing import (
    fare_component_audit,
    monthly_net_revenue,
    refund_matching,
)
from meterlake.audits.clock_changes import clock_change_audit
from meterlake.audits.commits import (
    latest_commit_rows_written,
    load_volume_drops,
    stale_silver_tables,
)
from meterlake.audits.completeness import (
    bronze_column_profile,
    missing_value_patterns,
    vendor_reporting_gaps,
    zone_reference_check,
)
from meterlake.audits.deliveries import (
    approx_distinct_trips,
    landing_schema_drift,
    stray_pickup_audit,
)
from meterlake.audits.duplicates import near_duplicate_trip_groups
from meterlake.audits.failures import (
    daily_quality_alerts,
    quarantine_review_sample,
    quarantine_root_causes,
    vendor_quality_scorecard,
)
from meterlake.audits.reissues import (
    late_trip_restatements,
    reissue_changes,
    reissue_corrections,
)
from meterlake.audits.rules import (
    quality_rule_counts,
    rule_impact_on_average,
    strict_quality_labels,
    trip_quality_labels,
)
from meterlake.audits.selftest import quality_rule_selftest

__all__ = [
    "approx_distinct_trips",
    "bronze_column_profile",
    "clock_change_audit",
    "daily_quality_alerts",
    "fare_component_audit",
    "landing_schema_drift",
    "late_trip_restatements",
    "latest_commit_rows_written",
    "load_volume_drops",
    "missing_value_patterns",
    "monthly_amount_drift",
    "monthly_net_revenue",
    "near_duplicate_trip_groups",
    "quality_rule_counts",
    "quality_rule_selftest",
    "quarantine_review_sample",
    "quarantine_root_causes",
    "refund_matching",
    "reissue_changes",
    "reissue_corrections",
    "rule_impact_on_average",
    "stale_silver_tables",
    "stray_pickup_audit",
    "strict_quality_labels",
    "trip_quality_labels",
    "vendor_quality_scorecard",
    "vendor_reporting_gaps",
    "zone_amount_clipping",
    "zone_amount_outliers",
    "zone_reference_check",
]
