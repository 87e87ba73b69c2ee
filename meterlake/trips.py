"""Taxi trip definitions: raw and conformed schemas, the natural key and the six data quality rules."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterlake.functions.clock import (
    SECONDS_PER_DAY,
    elapsed_seconds_sql,
    month_of,
    year_of,
)
from meterlake.operators.quality import UNCASTABLE_VALUE, Field, QualitySpec, Rule

RAW_PICKUP = "tpep_pickup_datetime"
RAW_DROPOFF = "tpep_dropoff_datetime"

MONTH = ("pickup_year", "pickup_month")
ROUTE = ("pulocationid", "dolocationid")

# Trips have no id, so vendor, timestamps and route form the natural key. Key comparisons are null-safe.
TRIP_KEY = ("vendor_id", "pickup_datetime", "dropoff_datetime", *ROUTE)
RAW_KEY = (RAW_PICKUP, RAW_DROPOFF, "vendorid", *ROUTE)

# Schema for yellow taxi files, using the widest published type for each column.
BRONZE_SCHEMA = """
    vendorid bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, passenger_count double,
    trip_distance double, ratecodeid double, store_and_fwd_flag string, pulocationid bigint, dolocationid bigint,
    payment_type bigint, fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double,
    improvement_surcharge double, total_amount double, congestion_surcharge double, airport_fee double
"""

# Schema for green taxi files, also using the widest published types.
GREEN_BRONZE_SCHEMA = """
    vendorid bigint, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, passenger_count double,
    trip_distance double, ratecodeid double, store_and_fwd_flag string, pulocationid bigint, dolocationid bigint,
    payment_type double, fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double,
    improvement_surcharge double, total_amount double, congestion_surcharge double, ehail_fee double, trip_type double
"""

_DURATION_SQL = elapsed_seconds_sql("pickup_datetime", "dropoff_datetime")

# Quarantine reasons and their failure conditions, in the order the reasons are reported.
TRIP_RULES = (
    Rule("invalid_total_amount", "total_amount <= 0"),
    Rule("invalid_passenger_count", "passenger_count <= 0"),
    Rule("null_pickup_datetime", "pickup_datetime IS NULL"),
    Rule("null_dropoff_datetime", "dropoff_datetime IS NULL"),
    Rule("invalid_trip_duration", "dropoff_datetime <= pickup_datetime"),
    Rule("trip_duration_too_long", f"{_DURATION_SQL} > {SECONDS_PER_DAY}"),
)


def build_fleet_spec(
    pickup_column: str,
    dropoff_column: str,
    lenient: Collection[str] = (),
    rules: tuple[Rule, ...] = TRIP_RULES,
) -> QualitySpec:
    """Build a fleet's quality spec from the names of its raw pickup and dropoff timestamp columns.

    ``lenient`` lists the conformed columns where an invalid cast yields null instead of failing the job.
    """
    column_mappings = (
        ("vendor_id", "vendorid", "int"),
        ("pickup_datetime", pickup_column, None),
        ("dropoff_datetime", dropoff_column, None),
        ("passenger_count", "passenger_count", "int"),
        ("total_amount", "total_amount", "double"),
    )
    fields = tuple(
        Field(name, source, data_type, name in lenient)
        for name, source, data_type in column_mappings
    )
    return QualitySpec(fields, rules, "pickup_datetime", *MONTH)


YELLOW_SPEC = build_fleet_spec(RAW_PICKUP, RAW_DROPOFF)

GREEN_TIME_COLUMNS = ("lpep_pickup_datetime", "lpep_dropoff_datetime")
GREEN_SPEC = build_fleet_spec(
    *GREEN_TIME_COLUMNS,
    lenient=("vendor_id", "passenger_count"),
    rules=(UNCASTABLE_VALUE, *TRIP_RULES),
)

# Quality spec and bronze schema for each fleet.
FLEETS = {
    "yellow": (YELLOW_SPEC, BRONZE_SCHEMA),
    "green": (GREEN_SPEC, GREEN_BRONZE_SCHEMA),
}


def duration_seconds() -> Column:
    """Return the duration of a conformed trip, with both timestamps floored to whole seconds."""
    return F.expr(_DURATION_SQL)


def pickup_month(pickup_column: str = "pickup_datetime") -> list[Column]:
    """Return the pickup year and month, aliased to their silver column names."""
    return [
        F.year(pickup_column).alias("pickup_year"),
        F.month(pickup_column).alias("pickup_month"),
    ]


def pickup_month_from_number(month_column: str) -> list[Column]:
    """Derive the :func:`pickup_month` columns from a ``month_number`` column."""
    return [
        year_of(F.col(month_column)).alias("pickup_year"),
        month_of(F.col(month_column)).alias("pickup_month"),
    ]


def pickup_hour() -> Column:
    """Return the pickup hour (0 to 23) of a conformed trip."""
    return F.hour("pickup_datetime").alias("pickup_hour")


def pickup_span(pickup_column: str = "pickup_datetime") -> list[Column]:
    """Return aggregate expressions for the earliest and latest pickup."""
    return [
        F.min(pickup_column).alias("first_pickup"),
        F.max(pickup_column).alias("last_pickup"),
    ]
