"""File re-ingestion: which rows each layer retains, and which scans are avoided."""

from datetime import datetime
from math import nan
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterlake.lakehouse import Lakehouse
from meterlake.lakehouse.compaction import compact
from meterlake.lakehouse.issues import ingest_file, list_file_revisions
from meterlake.sources.landing import SOURCE_COLUMN, LandingFile
from meterlake.sources.staging import StagingArea
from tests.support import (
    RAW_SCHEMA,
    data_files,
    collect_sorted_rows,
    make_trip,
    write_parquet,
)

# Synthetic revisions of a file, with a duplicate row, an out-of-period pickup and a null pickup.
FIRST_TRIPS = [
    make_trip(),
    make_trip(),
    make_trip(datetime(2011, 7, 1)),
    make_trip(None),
]
SECOND_TRIPS = [make_trip(total_amount=30.0), make_trip(total_amount=-30.0)]


def write_landing_file(
    lake: Lakehouse, name: str, trips: list[dict], schema: pa.Schema = RAW_SCHEMA
) -> LandingFile:
    write_parquet(f"{lake.landing.path}/{name}.parquet", trips, schema)
    return lake.landing.open([name])[0]


def get_layer_tables(lake: Lakehouse) -> tuple:
    return lake.bronze, lake.silver, lake.quarantine


def get_stored_amounts(lake: Lakehouse, source_name: str | None) -> list[list[float]]:
    layer_dfs = (
        table.read().where(F.col(SOURCE_COLUMN).eqNullSafe(source_name))
        for table in get_layer_tables(lake)
    )
    return [
        [amount for (amount,) in collect_sorted_rows(df, "total_amount")]
        for df in layer_dfs
    ]


@pytest.mark.parametrize(
    "trips",
    [
        FIRST_TRIPS,
        [],
        [
            dict.fromkeys(make_trip()),
            make_trip(total_amount=nan),
            make_trip(extra=-0.0),
        ],
    ],
)
def test_first_ingestion_records_revision_without_extra_scan(lake, trips):
    file = write_landing_file(
        lake, "may", trips, RAW_SCHEMA.set(0, pa.field("vendorid", pa.int32()))
    )
    with patch.object(
        LandingFile,
        "issue",
        side_effect=AssertionError("the file was scanned for its issue"),
    ):
        assert ingest_file(lake, file)
    assert [list_file_revisions(table, "may") for table in get_layer_tables(lake)] == [
        [file.issue()]
    ] * 3
    assert not ingest_file(lake, file)


def test_new_revision_replaces_previous_without_reading_stored_files(lake):
    for name in ("may", "june"):
        ingest_file(lake, write_landing_file(lake, name, FIRST_TRIPS))
    paths = [
        Path(table.path, file)
        for table in get_layer_tables(lake)
        for file in data_files(table.path)
    ]
    original_bytes = {path: path.read_bytes() for path in paths}
    for path in paths:
        # Deliberately corrupt the file so that any attempt to read it fails.
        path.write_bytes(b"unreadable")
    assert ingest_file(lake, write_landing_file(lake, "may", SECOND_TRIPS))
    for path in filter(Path.exists, paths):
        path.write_bytes(original_bytes[path])
    assert get_stored_amounts(lake, "may") == [[-30.0, 30.0], [30.0], [-30.0]]
    assert get_stored_amounts(lake, "june") == [[20.0] * 4, [20.0] * 3, [20.0]]


def test_new_revisions_preserve_other_sources_in_compacted_file(lake):
    for name in ("may", "june"):
        ingest_file(lake, write_landing_file(lake, name, FIRST_TRIPS))
    lake.silver.append_once(
        lake.silver.read().withColumn(SOURCE_COLUMN, F.lit(None).cast("string")),
        "no source",
    )
    assert compact(lake.silver)
    for trips, expected in (
        (SECOND_TRIPS, [[-30.0, 30.0], [30.0], [-30.0]]),
        ([], [[], [], []]),
    ):
        assert ingest_file(lake, write_landing_file(lake, "may", trips))
        assert get_stored_amounts(lake, "may") == expected
    assert get_stored_amounts(lake, "june") == [[20.0] * 4, [20.0] * 3, [20.0]]
    assert get_stored_amounts(lake, None) == [[], [20.0] * 6, []]


@pytest.mark.parametrize("earlier", [[], [FIRST_TRIPS]])
def test_ingestion_interrupted_between_layers_completes_on_retry(
    lake, stopping_at, earlier
):
    for trips in earlier:
        ingest_file(lake, write_landing_file(lake, "may", trips))
    file = write_landing_file(lake, "may", SECOND_TRIPS)
    with stopping_at(StagingArea, "finish", call=2):
        ingest_file(lake, file)
    assert [ingest_file(lake, file) for _ in range(2)] == [True, False]
    assert get_stored_amounts(lake, "may") == [[-30.0, 30.0], [30.0], [-30.0]]
