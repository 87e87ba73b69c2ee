"""Small input folders that are made up for the tests: one full of awkward rows, one spotless, and one empty."""

import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import NOON, RAW_SCHEMA, TIMESTAMP_TYPE, make_trip, write_parquet

_SOURCE_COLUMN_NAMES = {
    "vendorid": "VendorID",
    "ratecodeid": "RatecodeID",
    "pulocationid": "PULocationID",
}
_ZONES_SCHEMA = pa.schema(
    {
        "locationid": pa.int64(),
        "borough": pa.string(),
        "zone_name": pa.string(),
        "service_zone": pa.string(),
    }
)
_HISTORY_SCHEMA = pa.schema(
    {
        "table_name": pa.string(),
        "commit_version": pa.int64(),
        "commit_time": TIMESTAMP_TYPE,
        "operation_name": pa.string(),
        "operation_metrics": pa.map_(pa.string(), pa.string()),
    }
)
_LINEITEM_SCHEMA = pa.schema(
    {
        "l_orderkey": pa.int64(),
        "l_extendedprice": pa.float64(),
        "l_discount": pa.float64(),
        "l_tax": pa.float64(),
        "l_shipdate": TIMESTAMP_TYPE,
    }
)

# Ordinary days, both DST transitions, day/month/year boundaries, the Unix epoch, and an implausible future date.
_EDGE_CASE_TIMESTAMPS = (
    NOON,
    datetime(2023, 5, 31, 23, 59, 50),
    datetime(2023, 4, 30, 23, 59, 50),
    datetime(2023, 5, 3, 5, 59, 50),
    datetime(2023, 3, 12, 1, 59, 50),
    datetime(2023, 3, 12, 2, 30),
    datetime(2023, 3, 11, 12),
    datetime(2022, 11, 6, 1, 30),
    datetime(2022, 12, 31, 23, 59, 50),
    datetime(1969, 12, 31, 23, 59, 50),
    datetime(2036, 2, 7, 23, 45),
)


def make_edge_case_trips(count: int, seed: int) -> list[dict]:
    """Generate trips from small value sets to cover combinations of boundary values, ties, duplicates and nulls."""
    choice = random.Random(seed).choice
    trips = []
    for _ in range(count):
        pickup = choice(_EDGE_CASE_TIMESTAMPS) + timedelta(
            seconds=choice([0, 0, 0.9, 5, 5.000001, 9.5, 10, 14, 20])
        )
        non_finite_amounts = {2036: [nan, inf], 1969: [inf, -inf]}.get(pickup.year, [])
        trips.append(
            make_trip(
                choice([pickup] * 20 + [None]),
                choice(
                    [900] * 8
                    + [
                        905,
                        910,
                        10,
                        0.05,
                        0,
                        -300,
                        None,
                        86_400,
                        86_400.1,
                        86_400.9,
                        86_401,
                        -90_000,
                    ]
                ),
                vendorid=choice([1, 2, 2, 2, None]),
                passenger_count=choice(
                    [1.0] * 8 + [2.0, 2.75, 6.0, 0.5, 0.0, -1.0, None, None]
                ),
                trip_distance=choice([0.0, -0.0, 1.25, 2.5, 8.0, 9_000.0, None]),
                store_and_fwd_flag=choice(
                    ["N", "N", "N", "Y", "n", " N", "", "Ｎ", "🚕" * 40, None]
                ),
                pulocationid=choice([1, 1, 1, 2, 3, 4, 999, None]),
                dolocationid=choice([2, 2, 2, 1, 5, None]),
                payment_type=choice([1, 1, 2, None]),
                fare_amount=choice([12.0, 12.0, 12.005, 30.0, nan, None]),
                tip_amount=choice([3.0, 3.0, 0.0, 0.125, -0.125, inf, None]),
                total_amount=choice(
                    [20.0] * 8
                    + [
                        -20.0,
                        19.0,
                        21.125,
                        22.5,
                        23.0,
                        900.0,
                        0.0,
                        -0.0,
                        None,
                        *non_finite_amounts,
                    ]
                ),
            )
        )
    return [
        *trips,
        *[make_trip()] * (count // 2),
        *[dict.fromkeys(RAW_SCHEMA.names)] * 3,
    ]


def write_awkward_folder(folder: Path) -> str:
    """Write every input table with edge-case rows. About a third of the generated trips are duplicates of one trip."""
    choice = random.Random(0).choice
    counts = [
        "100",
        "49",
        "50",
        "0",
        "007",
        "9" * 18,
        "1" * 19,
        "12\n",
        " 12",
        "-3",
        "１２",
        "",
        None,
    ]
    metrics = [
        None,
        {},
        {"numoutputrows": "5"},
        *({"numOutputRows": count} for count in counts),
    ]
    operations = ["WRITE"] * 4 + ["OPTIMIZE", "write"]
    history = [
        (
            f"fleet_{table_index}.taxi_{layer}",
            version,
            NOON - timedelta(minutes=version),
            choice(operations),
            choice(metrics),
        )
        for layer in ("silver", "bronze")
        for table_index in range(30)
        for version in range(0, table_index * 30_000, 19_000)
    ]
    line_items = [
        (
            1,
            choice([5.0, 7.5, None]),
            choice([0.1, 0.0, nan, None]),
            choice([0.05, -1.0, None]),
            choice([*_EDGE_CASE_TIMESTAMPS, None]),
        )
        for _ in range(300)
    ]
    invalid_day_trips = [
        make_trip(datetime(2023, 5, 12, 9), vendorid=7, passenger_count=0.0)
    ] * 12
    raw_trips = make_edge_case_trips(2_000, seed=1) + invalid_day_trips
    extreme_passenger_trips = [
        make_trip(passenger_count=count)
        for count in (nan, inf, 3e9, -3e9, 2_147_483_647.0)
    ]
    green_trips = make_edge_case_trips(200, seed=5) + extreme_passenger_trips
    ten_percent_invalid = [make_trip()] * 9 + [make_trip(total_amount=0.0)]
    monthly_trips = [
        raw_trips[::3] + make_edge_case_trips(300, seed=2),
        make_edge_case_trips(300, seed=3),
        ten_percent_invalid,
    ]
    return _write_dataset(
        folder, raw_trips, monthly_trips, green_trips, history, line_items
    )


def write_awkward_folder_in_parts(folder: Path) -> str:
    """Write each edge-case table as a directory of part files, matching the layout of large tables."""
    for file in Path(write_awkward_folder(folder / "whole")).glob("*.parquet"):
        table = pq.read_table(file)
        (table_dir := folder / "in parts" / file.name).mkdir(parents=True)
        for part_index, batch in enumerate(
            table.to_batches(max_chunksize=len(table) // 4)
        ):
            pq.write_table(
                pa.Table.from_batches([batch]), table_dir / f"part-{part_index}.parquet"
            )
    return f"{folder}/in parts/"


def write_spotless_folder(folder: Path) -> str:
    """Write clean tables with no rule violations, duplicates or out-of-month rows."""
    trips = [make_trip(NOON - timedelta(days=9 * i)) for i in range(8)]
    return _write_dataset(
        folder, trips, [trips[:2]] * 3, trips, [], [(1, 5.0, 0.1, 0.05, NOON)]
    )


def write_empty_folder(folder: Path) -> str:
    """Write tables with a schema but no rows. The zone lookup table is still populated."""
    return _write_dataset(folder, [], [[]] * 3, [], [], [])


def _write_dataset(
    folder: Path,
    raw_trips: list,
    monthly_trips: list[list],
    green_trips: list,
    history: list,
    line_items: list,
) -> str:
    write_parquet(folder / "raw_trips.parquet", raw_trips)
    may, june, july, green_trips = (
        pa.Table.from_pylist(rows, RAW_SCHEMA) for rows in (*monthly_trips, green_trips)
    )
    null_column = pa.nulls(len(green_trips), pa.float64())
    green_trips = (
        green_trips.drop_columns("airport_fee")
        .append_column("ehail_fee", null_column)
        .append_column("trip_type", null_column)
    )
    green_renames = {
        f"tpep_{event}_datetime": f"lpep_{event}_datetime"
        for event in ("pickup", "dropoff")
    }
    source_tables = {
        "yellow_tripdata_2023_05": _apply_schema_drift(
            may,
            {"airport_fee": "Airport_fee"},
            vendorid="int32",
            passenger_count="int64",
        ),
        "yellow_tripdata_2023_06": _apply_schema_drift(
            june.select(RAW_SCHEMA.names[::-1]), {}
        ),
        "yellow_tripdata_2023_07": _apply_schema_drift(
            july, {"passenger_count": "Passenger_Count"}, passenger_count="int32"
        ),
        "green_tripdata_2023_05": _apply_schema_drift(
            green_trips, green_renames, payment_type="double"
        ),
    }
    for name, table in source_tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    zones = [
        (1, "Île Nord", "Port", "Core"),
        (2, "Unknown", "Port", None),
        (3, None, "Hill", "Outer"),
        (4, " port", None, ""),
    ]
    other_tables = (
        ("taxi_zones", zones, _ZONES_SCHEMA),
        ("table_history", history, _HISTORY_SCHEMA),
        ("lineitem", line_items, _LINEITEM_SCHEMA),
    )
    for name, rows, schema in other_tables:
        write_parquet(
            folder / f"{name}.parquet",
            (dict(zip(schema.names, row)) for row in rows),
            schema,
        )
    return str(folder)


def _apply_schema_drift(
    table: pa.Table, column_renames: dict[str, str], **type_overrides: str
) -> pa.Table:
    schema = pa.schema(
        {
            field.name: type_overrides.get(field.name, field.type)
            for field in table.schema
        }
    )
    return table.cast(schema, safe=False).rename_columns(
        _SOURCE_COLUMN_NAMES | column_renames
    )
