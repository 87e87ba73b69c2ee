"""Structured Streaming jobs. Each query replays stored data through a ``start_...`` function in its module."""

from meterlake.streaming.aggregates import (
    stream_borough_hourly_passengers,
    stream_monthly_average,
    stream_quality_alerts,
)
from meterlake.streaming.dedup import stream_trip_dedup
from meterlake.streaming.ingest import (
    stream_landing_to_bronze,
    stream_silver_quarantine,
)

__all__ = [
    "stream_borough_hourly_passengers",
    "stream_landing_to_bronze",
    "stream_monthly_average",
    "stream_quality_alerts",
    "stream_silver_quarantine",
    "stream_trip_dedup",
]
