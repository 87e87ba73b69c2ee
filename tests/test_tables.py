"""Tests for table schema enforcement, catalog registration, versioning and recovery from interrupted writes."""

from dataclasses import replace
from functools import partial
from pathlib import Path

import pytest

from meterlake.operators.schemas import SchemaMismatchError
from meterlake.sources.scratch import materialize
from meterlake.sources.staging import StagingArea
from meterlake.sources.storage import Storage
from meterlake.sources.tables import Append, Table, append_all
from meterlake.sources.versions import VersionedTable, VersionExpiredError
from tests.support import data_files, make_df, collect_sorted_rows


@pytest.fixture
def table(spark, lake) -> Table:
    numbers_table = Table(
        spark, f"{lake.settings.root}/numbers", ("part",), lake.catalog_name("numbers")
    )
    assert numbers_table.overwrite(make_df(spark, part=[1, 2], value=[10, 20])) == 2
    return numbers_table


def test_overwrite_drops_old_partitions_from_storage_and_catalog(spark, table):
    spark.table(table.name).collect()
    table.overwrite(make_df(spark, part=[2, 3], value=[21, 30]))
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.table(table.name), "part", "value")
        == [(2, 21), (3, 30)]
    )
    assert collect_sorted_rows(spark.sql(f"SHOW PARTITIONS {table.name}")) == [
        ("part=2",),
        ("part=3",),
    ]


def test_keep_replaced_table_survives_failed_overwrite_and_backs_up_old_data(
    spark, table
):
    table_with_backup = replace(table, keep_replaced=True)
    files_before = data_files(table.path)
    with pytest.raises(Exception, match="broken"):
        table_with_backup.overwrite(
            spark.range(1).selectExpr(
                "id AS part", "bigint(raise_error('broken')) AS value"
            )
        )
    assert data_files(table.path) == files_before
    assert (
        table_with_backup.overwrite(
            make_df(spark, part=[3], note=["new"]), replace_schema=True
        )
        == 1
    )
    assert collect_sorted_rows(spark.table(table.name), "part", "note") == [(3, "new")]
    [backup_dir] = Path(f"{table.path}.replaced").iterdir()
    assert collect_sorted_rows(Table(spark, str(backup_dir)).read()) == [
        (1, 10),
        (2, 20),
    ]


@pytest.mark.parametrize("move", range(1, 6))
def test_interrupted_table_swap_is_atomic_after_recovery(
    spark, table, stopping_at, move
):
    with stopping_at(Storage, "move", call=move):
        replace(table, keep_replaced=True).overwrite(
            make_df(spark, part=[3], value=[30])
        )
    table.recover()
    assert collect_sorted_rows(spark.table(table.name), "part", "value") in (
        [(1, 10), (2, 20)],
        [(3, 30)],
    )


def test_empty_table_preserves_schema(table):
    dtypes_before = table.read().dtypes
    assert table.overwrite(materialize(table.read()).limit(0)) == 0
    assert (table.read().dtypes, table.read().count()) == (dtypes_before, 0)


def test_rejects_schema_mismatch_unless_replace_schema_is_set(spark, table):
    mismatched_df = make_df(spark, part=[1], value=[0.5], note=["new"])
    incremental_writes = partial(table.overwrite_partition, partition=(1,)), partial(
        table.append_once, load_id="a"
    )
    for write in (table.overwrite, table.republish, table.rewrite, *incremental_writes):
        with pytest.raises(SchemaMismatchError):
            write(mismatched_df)
    assert collect_sorted_rows(table.read()) == [(1, 10), (2, 20)]
    table.overwrite(mismatched_df, replace_schema=True)
    assert collect_sorted_rows(spark.table(table.name), "part", "value", "note") == [
        (1, 0.5, "new")
    ]


def test_enforces_schema_of_externally_written_directory(spark, tmp_path):
    make_df(spark, value=[1]).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(SchemaMismatchError):
        Table(spark, str(tmp_path / "plain")).overwrite(make_df(spark, value=["text"]))


def test_rejects_catalog_name_registered_to_another_location(spark, table, tmp_path):
    with pytest.raises(ValueError, match="already registered"):
        Table(spark, str(tmp_path / "other"), name=table.name).overwrite(
            make_df(spark, other=[1])
        )
    assert spark.table(table.name).count() == 2


def test_append_is_idempotent_and_preserves_existing_files(spark, table):
    files_before = data_files(table.path)
    batch_df = make_df(spark, part=[2, 3], value=[20, 30])
    assert [table.append_once(batch_df, "load/1", note="first") for _ in range(2)] == [
        2,
        0,
    ]
    assert collect_sorted_rows(spark.table(table.name), "part", "value") == [
        (1, 10),
        (2, 20),
        (2, 20),
        (3, 30),
    ]
    assert files_before.items() <= data_files(table.path).items()
    assert table.loads() == [{"load_id": "load/1", "rows": 2, "note": "first"}]
    assert not data_files(f"{table.path}.staging")


@pytest.mark.parametrize("move", range(1, 8))
def test_interrupted_append_completes_exactly_once(spark, table, stopping_at, move):
    batch_df = make_df(spark, part=[1, 2, 3], value=[11, 21, 31])
    with stopping_at(Storage, "move", call=move):
        table.append_once(batch_df, "more")
    table.append_once(batch_df, "more")
    assert collect_sorted_rows(table.read()) == [
        (1, 10),
        (1, 11),
        (2, 20),
        (2, 21),
        (3, 31),
    ]


def test_rewrite_interrupted_during_file_swap_recovers_without_data_loss(
    table, stopping_at
):
    with stopping_at(StagingArea, "finish"):
        table.rewrite(table.read().selectExpr("part", "value + 1 AS value"))
    # Simulate a partial swap: a partition's old files are removed, but the new ones have not been moved in yet.
    for file in Path(table.path, "part=1").glob("*.parquet"):
        file.unlink()
    with pytest.raises(RuntimeError, match="unfinished"):
        table.rewrite(table.read())
    table.recover()
    assert collect_sorted_rows(table.read()) == [(1, 11), (2, 21)]


@pytest.mark.parametrize("move", range(1, 8))
def test_interrupted_rewrite_is_atomic_after_recovery(spark, table, stopping_at, move):
    with stopping_at(Storage, "move", call=move):
        table.rewrite(table.read().selectExpr("part + 1 AS part", "value"))
    table.recover()
    assert collect_sorted_rows(spark.table(table.name), "part", "value") in (
        [(1, 10), (2, 20)],
        [(2, 10), (3, 20)],
    )


def test_failed_rename_retains_staged_files_for_recovery(table, monkeypatch):
    def fail_move_into_table(storage, source, destination):
        if destination.startswith(f"{table.path}/"):
            raise OSError("storage is away")
        original_move(storage, source, destination)

    original_move = Storage.move
    with monkeypatch.context() as patch, pytest.raises(OSError, match="away"):
        patch.setattr(Storage, "move", fail_move_into_table)
        table.rewrite(table.read().selectExpr("part", "value + 1 AS value"))
    table.recover()
    assert collect_sorted_rows(table.read()) == [(1, 11), (2, 21)]


def test_dropped_partitions_are_backed_up(spark, table):
    dropped_files = data_files(f"{table.path}/part=1")
    table.drop_partitions([(1,), (9,)])
    assert collect_sorted_rows(spark.sql(f"SHOW PARTITIONS {table.name}")) == [
        ("part=2",)
    ]
    assert [Path(file).name for file in data_files(f"{table.path}.replaced")] == list(
        dropped_files
    )


def test_append_all_commits_nothing_on_write_failure_and_skips_duplicate_loads(
    spark, table
):
    valid_append = Append(table, make_df(spark, part=[3], value=[30]), "good")
    failing_append = Append(
        table,
        spark.range(1).selectExpr(
            "id AS part", "bigint(raise_error('broken')) AS value"
        ),
        "bad",
    )
    with pytest.raises(Exception, match="broken"):
        append_all([valid_append, failing_append])
    assert table.loads() == [] and not data_files(f"{table.path}.staging")
    assert append_all([valid_append, valid_append]) == [1, 0]


def test_rebalance_writes_one_file_per_small_partition(spark, tmp_path):
    df = spark.range(600, numPartitions=6).selectExpr("id % 3 AS part", "id")
    assert (
        Table(spark, str(tmp_path / "even"), ("part",), rebalance=True).overwrite(df)
        == 600
    )
    assert len(data_files(str(tmp_path / "even"))) == 3


def test_failed_rewrite_verification_leaves_table_unchanged(table):
    def fail_verification(_):
        raise ValueError("not the same")

    files_before = data_files(table.path)
    with pytest.raises(ValueError, match="not the same"):
        table.rewrite(table.read().limit(1), fail_verification)
    table.recover()
    assert data_files(table.path) == files_before


def test_versions_are_immutable_and_restore_is_zero_copy(spark, tmp_path):
    versioned_table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(LookupError):
        versioned_table.read()
    versioned_table.write(make_df(spark, a=[1, 2]))
    versioned_table.write(make_df(spark, b=["x"]))
    files_before = data_files(str(tmp_path))
    versioned_table.restore(0)
    assert data_files(str(tmp_path)) == files_before
    assert [
        collect_sorted_rows(versioned_table.read(version)) for version in (0, 1, None)
    ] == [[(1,), (2,)], [("x",)], [(1,), (2,)]]
    assert [(v.operation, v.rows_written) for v in versioned_table.history()] == [
        ("WRITE", 2),
        ("WRITE", 1),
        ("RESTORE", 2),
    ]


def test_uncommitted_version_is_not_visible(spark, tmp_path, stopping_at):
    versioned_table = VersionedTable(spark, str(tmp_path))
    versioned_table.write(make_df(spark, a=[1]))
    with stopping_at(VersionedTable, "_commit"):
        versioned_table.write(make_df(spark, a=[2]))
    assert collect_sorted_rows(versioned_table.read()) == [(1,)]


def test_expire_deletes_unreferenced_data_but_only_reports_directories_from_other_runs(
    spark, tmp_path
):
    previous_run_version = VersionedTable(spark, str(tmp_path)).write(
        make_df(spark, a=[0])
    )
    versioned_table = VersionedTable(spark, str(tmp_path))
    _, expired_version = (
        versioned_table.write(make_df(spark, a=[value]).coalesce(1)) for value in (1, 2)
    )
    versioned_table.restore(1)
    [freed_bytes] = (
        file.stat().st_size
        for file in (tmp_path / expired_version.folder).glob("*.parquet")
    )
    skipped_dirs = [str(tmp_path / previous_run_version.folder)]
    assert [versioned_table.expire(retain_count) for retain_count in (1, 1, 3)] == [
        (1, freed_bytes, skipped_dirs),
        (0, 0, skipped_dirs),
        (0, 0, skipped_dirs),
    ]
    assert (
        collect_sorted_rows(versioned_table.read()) == [(1,)]
        and len(versioned_table.history()) == 4
    )
    assert (
        data_files(skipped_dirs[0]) and not (tmp_path / expired_version.folder).exists()
    )
    for operation in (versioned_table.read, versioned_table.restore):
        with pytest.raises(VersionExpiredError):
            operation(1)
    with pytest.raises(ValueError, match="at least one"):
        versioned_table.expire(0)


def test_republish_backs_up_other_writes_but_not_its_own_previous_versions(
    spark, table
):
    for value in (1, 2, 3):
        table.republish(make_df(spark, part=[value], value=[value]))
    [backup_dir] = Path(f"{table.path}.replaced").iterdir()
    assert (
        collect_sorted_rows(spark.table(table.name)) == [(3, 3)]
        and Table(spark, str(backup_dir)).read().count() == 2
    )
    assert not data_files(f"{table.path}.staging")


def test_read_rejects_format_mismatch(table):
    with pytest.raises(ValueError, match="stored as parquet"):
        replace(table, format="orc").read()
