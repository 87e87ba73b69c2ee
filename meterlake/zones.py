"""Enrich trips with attributes from the zone lookup table."""

from pyspark.sql import DataFrame

from meterlake.operators.lookup import Lookup

UNKNOWN_BOROUGH = "Unknown"


def borough_lookup(zones: DataFrame) -> Lookup:
    """Build a lookup from ``locationid`` to borough, with size statistics for joins."""
    return Lookup.of(zones.select("locationid", "borough"))


def with_borough(
    trips_df: DataFrame, boroughs: Lookup, zone_column: str, output_column: str
) -> DataFrame:
    """Add the borough of ``zone_column`` as ``output_column``. Null or unmatched ids and null boroughs yield ``'Unknown'``."""
    renamed_lookup = boroughs.select(
        **{zone_column: "locationid", output_column: "borough"}
    )
    return renamed_lookup.join_to(trips_df, [zone_column]).fillna(
        {output_column: UNKNOWN_BOROUGH}
    )
