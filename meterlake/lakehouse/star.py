"""Star schema for dashboards: one fact per trip, with foreign keys to the date, vendor, payment and zone dimensions.

All tables are append-only and written once per load, so surrogate keys are stable and interrupted loads can be retried.
An unknown (null) value is a regular dimension member, so foreign keys are never null.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.lakehouse.layout import Lakehouse
from meterlake.operators.lookup import Lookup
from meterlake.operators.schemas import union_with_label
from meterlake.sources.scratch import materialize
from meterlake.sources.tables import Append, Table, append_all
from meterlake.trips import MONTH, ROUTE

RAW_COLUMNS = (*ROUTE, "payment_type")

# Maps each foreign key to its dimension and the SQL expression for the natural key.
FOREIGN_KEYS = {
    "date_key": ("date", "date(pickup_datetime)"),
    "vendor_key": ("vendor", "vendor_id"),
    "payment_key": ("payment", "payment_type"),
    "pickup_zone_key": ("zone", "pulocationid"),
    "dropoff_zone_key": ("zone", "dolocationid"),
}
DIMENSIONS = tuple(dict.fromkeys(dimension for dimension, _ in FOREIGN_KEYS.values()))
MEASURES = ("pickup_datetime", "dropoff_datetime", "passenger_count", "total_amount")


class ReferentialIntegrityError(RuntimeError):
    """Raised when a foreign key does not match exactly one dimension member."""


def get_dimension_table(lake: Lakehouse, dimension: str) -> Table:
    """Return a dimension table with ``member`` (string), ``member_key`` and ``first_load``, plus names for zones."""
    return lake.gold_table(f"dim_{dimension}")


def load_star_schema(
    lake: Lakehouse, trips: DataFrame, zones: DataFrame, load_number: int
) -> int:
    """Load valid ``trips``, including their :data:`RAW_COLUMNS`, as ``load_number`` and return the new fact count.

    New members from ``trips`` or ``zones`` are inserted into their dimensions before any fact references them.
    """
    natural_keys = {
        key: F.expr(f"string({expression})")
        for key, (_, expression) in FOREIGN_KEYS.items()
    }
    zone_members = zones.select(
        F.col("locationid").cast("string").alias("member"), "*"
    ).drop("locationid")
    candidates = trips.select(
        F.inline(_tag_with_dimension(natural_keys, "member"))
    ).drop("key")
    candidates = materialize(
        candidates.union(zone_members.select(F.lit("zone"), "member")).distinct()
    )
    appends = []
    for dimension in DIMENSIONS:
        table = get_dimension_table(lake, dimension)
        new_members = _build_new_members(
            candidates.where(F.col("dimension") == dimension).select("member"),
            table,
            load_number,
        )
        appends.append(
            Append(
                table,
                (
                    new_members.join(zone_members, "member", "left")
                    if dimension == "zone"
                    else new_members
                ),
                f"{load_number:d}",
            )
        )
    append_all(appends)

    facts = trips
    # Wrap the join key in a struct to make the join null-safe: null struct fields compare equal.
    join_key = F.struct("member").alias("wrapped")
    lookups = {
        name: Lookup.of(
            get_dimension_table(lake, name).read().select(join_key, "member_key")
        )
        for name in DIMENSIONS
    }
    for key, (dimension, _) in FOREIGN_KEYS.items():
        facts = facts.withColumn("wrapped", F.struct(natural_keys[key].alias("member")))
        facts = (
            lookups[dimension]
            .select(wrapped="wrapped", **{key: "member_key"})
            .join_to(facts, ["wrapped"])
        )
    return lake.trip_facts.append_once(
        facts.select(*FOREIGN_KEYS, *MEASURES, *MONTH), f"{load_number:d}"
    )


def aggregate_by_foreign_key(facts: DataFrame, *aggregations: Column) -> DataFrame:
    """Aggregate facts by foreign key column (``key``), its ``dimension`` and its value (``member_key``)."""
    keys = F.inline(
        _tag_with_dimension({key: F.col(key) for key in FOREIGN_KEYS}, "member_key")
    )
    return (
        facts.select(*MEASURES, keys)
        .groupBy("key", "dimension", "member_key")
        .agg(*aggregations)
    )


def validate_referential_integrity(lake: Lakehouse) -> None:
    """Raise unless every foreign key in the fact table matches exactly one dimension member."""
    dimensions = {name: get_dimension_table(lake, name).read() for name in DIMENSIONS}
    members = union_with_label(dimensions, "dimension", "member_key")
    unique_keys = members.groupBy("dimension", "member_key").count().where("count = 1")
    referenced_keys = aggregate_by_foreign_key(
        lake.trip_facts.read(), F.count("*").alias("facts")
    )
    if violation := referenced_keys.join(
        unique_keys, ["dimension", "member_key"], "left_anti"
    ).first():
        raise ReferentialIntegrityError(
            f"{violation.facts} facts have the {violation.key} {violation.member_key}, not one member's"
        )


def _tag_with_dimension(columns: dict[str, Column], value_name: str) -> Column:
    labels = {
        key: (F.lit(key).alias("key"), F.lit(FOREIGN_KEYS[key][0]).alias("dimension"))
        for key in columns
    }
    return F.array(
        *(
            F.struct(*labels[key], column.alias(value_name))
            for key, column in columns.items()
        )
    )


def _build_new_members(
    candidates: DataFrame, table: Table, load_number: int
) -> DataFrame:
    """Return the members missing from ``table``, with surrogate keys above its current maximum."""
    existing = table.read_or_empty("member string, member_key bigint")
    max_key = existing.agg(F.max("member_key")).first()[0] or 0
    new_members = candidates.join(
        existing, candidates["member"].eqNullSafe(existing["member"]), "left_anti"
    )
    return new_members.withColumns(
        {
            "member_key": F.monotonically_increasing_id() + max_key + 1,
            "first_load": F.lit(load_number),
        }
    )
