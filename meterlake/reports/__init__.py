"""Business reports. Each query reads silver trips from a data directory and applies a transform from its module."""

from meterlake.reports.answers import hourly_average_passengers, monthly_average_total
from meterlake.reports.demand import (
    daily_peak_concurrency,
    hourly_duration_percentiles,
    weekday_hour_demand,
)
from meterlake.reports.estimates import (
    approx_amount_quantiles,
    approx_heavy_routes,
    sampled_monthly_average,
)
from meterlake.reports.passengers import (
    fleet_hourly_passengers,
    passenger_count_imputation,
)
from meterlake.reports.revenue import (
    daily_revenue_rolling,
    monthly_average_bridge,
    monthly_revenue_growth,
    vendor_month_subtotals,
)
from meterlake.reports.routes import (
    borough_flow_matrix,
    monthly_top_routes,
    zone_flow_rank,
)
from meterlake.reports.waits import zone_next_pickup_waits

__all__ = [
    "approx_amount_quantiles",
    "approx_heavy_routes",
    "borough_flow_matrix",
    "daily_peak_concurrency",
    "daily_revenue_rolling",
    "fleet_hourly_passengers",
    "hourly_average_passengers",
    "hourly_duration_percentiles",
    "monthly_average_bridge",
    "monthly_average_total",
    "monthly_revenue_growth",
    "monthly_top_routes",
    "passenger_count_imputation",
    "sampled_monthly_average",
    "vendor_month_subtotals",
    "weekday_hour_demand",
    "zone_flow_rank",
    "zone_next_pickup_waits",
]
