"""Landing monthly files and loading them into bronze."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterlake.lakehouse import extract
from meterlake.lakehouse.bronze import (
    is_current,
    load_bronze,
    load_conforming_files,
    load_new_files,
)
from meterlake.lakehouse.extract import NoFilesLandedError, land_months
from meterlake.operators.schemas import SchemaMismatchError
from meterlake.session import session_settings
from meterlake.sources import transfer
from meterlake.sources.landing import union_files
from meterlake.sources.staging import StagingArea
from meterlake.sources.storage import Storage
from tests.support import data_files, get_physical_plan, collect_sorted_rows


def write_landing_file(
    directory: str, filename: str, *columns: tuple[str, list]
) -> None:
    path = Path(directory, filename)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(
            [values for _, values in columns], names=[name for name, _ in columns]
        ),
        path,
    )


def test_land_months_is_idempotent_and_skips_missing_months(lake):
    columns = ("Trip Miles", [1.5, 1.5]), ("ID", pa.array([7, 7], "int32"))
    for fleet, month in (("yellow", 2), ("yellow", 3), ("yellow", 4), ("green", 1)):
        write_landing_file(
            lake.settings.offer_folder,
            f"{fleet}_tripdata_2023-{month:02d}.parquet",
            *columns,
        )
    write_landing_file(
        lake.landing.path, "yellow_tripdata_2023-02.parquet", ("earlier", [1])
    )

    assert [result.status for result in land_months(lake, 2023, 1, 3)] == [
        "missing",
        "kept",
        "landed",
    ]
    existing_file, new_file = lake.landing.files()
    assert existing_file.schema.names == ["earlier"]
    assert new_file.schema.simpleString() == "struct<Trip Miles:double,ID:int>"
    assert collect_sorted_rows(new_file.read()) == [(1.5, 7)] * 2

    files_before = data_files(lake.landing.path)
    assert [result.status for result in land_months(lake, 2023, 1, 3)] == [
        "missing",
        "kept",
        "kept",
    ]
    assert data_files(lake.landing.path) == files_before


@pytest.mark.parametrize("task_copy_bytes", [transfer.TASK_COPY_BYTES, 0])
def test_files_and_part_file_directories_are_copied_byte_for_byte(
    lake, monkeypatch, task_copy_bytes
):
    monkeypatch.setattr(transfer, "TASK_COPY_BYTES", task_copy_bytes)
    names = [
        f"yellow_tripdata_2023-{suffix}.parquet"
        for suffix in ("01", "02.parquet/a", "02.parquet/b [1] 100%")
    ]
    for name in names:
        write_landing_file(
            lake.settings.offer_folder,
            name,
            ("n", pa.array([255], "uint8")),
            ("N", [None]),
            ("name", [name]),
        )
    land_months(lake, 2023, 1, 2)
    assert sorted(data_files(lake.landing.path)) == names
    for name in names:
        assert (
            Path(lake.landing.path, name).read_bytes()
            == Path(lake.settings.offer_folder, name).read_bytes()
        )


def test_spark_task_copies_multi_split_file_byte_for_byte(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(transfer, "TASK_COPY_BYTES", 0)
    source = tmp_path / "large.parquet"
    rng = random.Random(1)
    write_landing_file(
        str(tmp_path),
        source.name,
        ("noise", [rng.randbytes(500) + b"111\r\n" for _ in range(2000)]),
    )
    jobs_before = spark.sparkContext.statusTracker().getJobIdsForGroup()
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "9001",
        "spark.sql.files.maxRecordsPerFile": "10",
    }
    with session_settings(spark, small_split_conf):
        copied_path = transfer.copy_parquet(spark, str(source), str(tmp_path / "draft"))
    assert Path(copied_path).read_bytes() == source.read_bytes()
    assert set(spark.sparkContext.statusTracker().getJobIdsForGroup()) - set(
        jobs_before
    )


@pytest.mark.parametrize("task_copy_bytes", [transfer.TASK_COPY_BYTES, 0])
def test_corrupt_file_is_retried_reported_and_skipped(
    lake, monkeypatch, task_copy_bytes
):
    sleep_calls = []
    monkeypatch.setattr(transfer, "TASK_COPY_BYTES", task_copy_bytes)
    monkeypatch.setattr(extract, "sleep", sleep_calls.append)
    write_landing_file(
        lake.settings.offer_folder, "yellow_tripdata_2023-04.parquet", ("a", [1])
    )
    # Deliberately corrupted files: empty, truncated, and with an invalid footer.
    for month, content in enumerate(
        [b"", b"PAR1 cut short", b"PAR1 no footer PAR1"], start=1
    ):
        Path(
            lake.settings.offer_folder, f"yellow_tripdata_2023-0{month}.parquet"
        ).write_bytes(content)
    outcomes = [
        (result.status, result.attempts, bool(result.error))
        for result in land_months(lake, 2023, 1, 4)
    ]
    assert (
        outcomes == [("failed", 3, True)] * 3 + [("landed", 1, False)]
        and sleep_calls.count(5) == 6
    )
    assert [path.name for path in Path(lake.landing.path).glob("[!.]*")] == [
        "yellow_tripdata_2023-04.parquet"
    ]
    with pytest.raises(NoFilesLandedError, match="is empty"):
        land_months(lake, 2023, 1, 1)


def test_hidden_landing_file_is_skipped_and_logged(lake, caplog):
    write_landing_file(lake.landing.path, "_may.parquet", ("a", [1]))
    assert lake.landing.names() == [] and "_may.parquet" in caplog.text


def test_land_months_with_empty_unavailable_or_invalid_range(lake):
    assert land_months(lake, 2023, 5, 1) == []
    with pytest.raises(FileNotFoundError):
        land_months(lake, 2023, 1, 5)
    for month in (1.0, "1", True):
        with pytest.raises(TypeError):
            land_months(lake, 2023, month, 5)


def test_interrupted_transfer_does_not_count_as_landed(lake, stopping_at):
    write_landing_file(
        lake.settings.offer_folder, "yellow_tripdata_2023-01.parquet", ("a", [1])
    )
    with stopping_at(Storage, "move"):
        land_months(lake, 2023, 1, 1)
    assert [result.status for result in land_months(lake, 2023, 1, 1)] == ["landed"]


def test_load_bronze_unions_only_top_level_parquet_files(spark, lake):
    write_landing_file(
        lake.landing.path,
        "a.parquet",
        ("VendorID", pa.array([1], "int32")),
        ("Trip Distance.mi", [2]),
    )
    write_landing_file(
        lake.landing.path,
        "b.parquet",
        ("trip_distance.mi", [2.5]),
        ("vendorid", [2**40]),
    )
    for ignored_file in ("older/c.parquet", "d.parquet.bak", "_e.parquet"):
        write_landing_file(lake.landing.path, ignored_file, ("other", [0]))
    assert [load_bronze(lake.landing, lake.bronze) for _ in range(2)] == [2, 2]
    assert spark.table(lake.bronze.name).dtypes == [
        ("vendorid", "bigint"),
        ("trip_distance.mi", "double"),
    ]
    assert collect_sorted_rows(spark.table(lake.bronze.name)) == [
        (1, 2.0),
        (2**40, 2.5),
    ]


def test_files_with_same_schema_share_a_scan(lake):
    for i in range(6):
        write_landing_file(
            lake.landing.path, f"{i}.parquet", ("a" if i % 2 else "A", [i])
        )
    assert get_physical_plan(union_files(lake.landing.files())).count("FileScan") == 2


@pytest.mark.parametrize(
    "names", [["a"], ["a", "b_c", "B c"], ["a", "b_c", "A"], ["a", "b_c", "a"]]
)
def test_missing_or_colliding_columns_leave_bronze_unchanged(lake, names):
    with pytest.raises(FileNotFoundError):
        load_bronze(lake.landing, lake.bronze)
    write_landing_file(lake.landing.path, "1.parquet", ("a", [1]), ("b_c", [2]))
    load_bronze(lake.landing, lake.bronze)
    write_landing_file(lake.landing.path, "2.parquet", *((name, [0]) for name in names))
    with pytest.raises(SchemaMismatchError):
        load_bronze(lake.landing, lake.bronze)
    assert collect_sorted_rows(lake.bronze.read()) == [(1, 2)]


def test_schema_validation_rejects_files_and_records_reasons(spark, lake):
    for file, names in {
        "fits": "BA",
        "foreign": "azy",
        "two_cases": "aAb",
        "twice": "abb",
    }.items():
        write_landing_file(
            lake.landing.path, f"{file}.parquet", *((name, [1.5]) for name in names)
        )
    audit_table = lake.audit_table("verdicts")
    assert (
        load_conforming_files(
            lake.landing.files(),
            spark.sql("SELECT 1 a, 2 b").schema,
            lake.bronze,
            audit_table,
        )
        == 1
    )
    assert collect_sorted_rows(lake.bronze.read()) == [(1.5, 1.5, "fits")]
    assert collect_sorted_rows(audit_table.read()) == [
        ("fits", True, "", "", ""),
        ("foreign", False, "b", "y,z", ""),
        ("twice", False, "", "", "b"),
        ("two_cases", False, "", "", "a"),
    ]
    assert [file.row_count().first().row_count for file in lake.landing.files()] == [
        1
    ] * 4


def test_interrupted_incremental_load_resumes_without_duplicating_rows(
    lake, stopping_at
):
    write_landing_file(lake.landing.path, "1.parquet", ("N", pa.array([1, 1], "int32")))
    write_landing_file(lake.landing.path, "2.parquet", ("n", [2.5]))
    with stopping_at(StagingArea, "finish", call=2):
        load_new_files(lake.landing, lake.bronze, "n double")
    files_before = data_files(lake.bronze.path)
    write_landing_file(lake.landing.path, "3.parquet", ("n", [3]))
    assert load_new_files(lake.landing, lake.bronze, "n double") == {"3": 1}
    assert load_new_files(lake.landing, lake.bronze, "n double") == {}
    assert collect_sorted_rows(lake.bronze.read()) == [
        (1.0, "1"),
        (1.0, "1"),
        (2.5, "2"),
        (3.0, "3"),
    ]
    assert files_before.items() <= data_files(lake.bronze.path).items()


def test_incremental_load_skips_files_ingested_by_full_load(lake):
    write_landing_file(lake.landing.path, "1.parquet", ("n", [1.5]))
    load_bronze(lake.landing, lake.bronze, with_source=True)
    write_landing_file(lake.landing.path, "2.parquet", ("n", [2]))
    assert load_new_files(lake.landing, lake.bronze, "n double") == {"2": 1}


def test_bronze_is_current_only_after_a_complete_load_of_the_same_files(
    lake, stopping_at
):
    write_landing_file(lake.landing.path, "1.parquet", ("n", [1]))
    with stopping_at(Storage, "write_json"):
        load_bronze(lake.landing, lake.bronze)
    assert not is_current(lake.landing, lake.bronze)
    for changed_file in ("1.parquet", "2.parquet"):
        load_bronze(lake.landing, lake.bronze)
        assert is_current(lake.landing, lake.bronze)
        write_landing_file(lake.landing.path, changed_file, ("n", [2]))
        assert not is_current(lake.landing, lake.bronze)


def test_incremental_load_rejects_narrowing_cast(lake):
    write_landing_file(lake.landing.path, "1.parquet", ("n", [2.5]))
    with pytest.raises(SchemaMismatchError, match="do not fit"):
        load_new_files(lake.landing, lake.bronze, "n bigint")
