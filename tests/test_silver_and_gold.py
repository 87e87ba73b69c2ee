"""Tests for silver loads, corrections and maintenance, and for the downstream gold layer."""

from datetime import datetime
from math import nan
from pathlib import Path

import pytest

from meterlake.audits.reconciliation import reconcile
from meterlake.lakehouse import star
from meterlake.lakehouse.archive import archive_out_of_period_trips
from meterlake.lakehouse.compaction import compact, summarize_file_layout
from meterlake.lakehouse.gold import (
    HOURLY_VIEW,
    MonthlyTotals,
    get_dashboard_series,
    publish_views,
)
from meterlake.lakehouse.replay import replay_quarantine
from meterlake.lakehouse.silver import (
    append_batches,
    load_silver,
    publish_passing_files,
    replace_month,
)
from meterlake.lakehouse.unique_trips import upsert_trips, write_unique_trips
from meterlake.operators.keyed import RowMismatchError
from meterlake.operators.schemas import SchemaMismatchError
from meterlake.session import session_settings
from meterlake.sources.staging import StagingArea
from meterlake.sources.storage import Storage
from meterlake.sources.tables import Table
from meterlake.sources.versions import VersionedTable
from meterlake.trips import GREEN_SPEC, RAW_DROPOFF, RAW_PICKUP, ROUTE, YELLOW_SPEC
from tests.support import (
    NOON,
    to_green_schema,
    data_files,
    make_df,
    get_physical_plan,
    make_raw_trips_df,
    collect_sorted_rows,
    make_trip,
    write_parquet,
)

APRIL = datetime(2023, 4, 30, 23, 50)
OUT_OF_RANGE_PICKUP = datetime(2011, 7, 1)
REFUND_TRIP = make_trip(total_amount=-20.0)


@pytest.fixture
def load(spark, lake):
    return lambda *trips: load_silver(
        make_raw_trips_df(spark, trips), YELLOW_SPEC, lake.silver, lake.quarantine
    )


@pytest.fixture
def append(spark, lake):
    def append_batch(load_id: str, *trips: dict):
        return append_batches(
            {load_id: make_raw_trips_df(spark, trips)},
            YELLOW_SPEC,
            lake.silver,
            lake.quarantine,
        )

    return append_batch


def get_april_files(table: Table) -> dict:
    files = data_files(f"{table.path}/pickup_year=2023/pickup_month=4")
    assert files
    return files


def get_stored_counts(lake) -> tuple[int, int]:
    return (
        lake.spark.table(lake.silver.name).count(),
        lake.spark.table(lake.quarantine.name).count(),
    )


def test_clean_load_does_not_create_or_modify_quarantine(spark, lake, load):
    assert load(make_trip()) == (1, 0)
    assert not lake.quarantine.exists() and not spark.catalog.tableExists(
        lake.quarantine.name
    )
    assert load(make_trip(), make_trip(APRIL), REFUND_TRIP) == (2, 1)
    files_before = data_files(lake.quarantine.path)
    assert load(make_trip()) == (1, 0)
    assert (
        get_stored_counts(lake) == (1, 1)
        and data_files(lake.quarantine.path) == files_before
    )


def test_cast_failure_leaves_silver_and_quarantine_unchanged(lake, load):
    load(make_trip(), REFUND_TRIP)
    with pytest.raises(Exception, match="does not fit"):
        load(make_trip(passenger_count=nan))
    assert get_stored_counts(lake) == (1, 1)


def test_schema_mismatch_leaves_silver_and_quarantine_unchanged(spark, lake, load):
    load(make_trip(), REFUND_TRIP)
    raw_df = make_raw_trips_df(spark, [make_trip(), REFUND_TRIP] * 2)
    tz_aware_df = raw_df.withColumns(
        {name: raw_df[name].cast("timestamp") for name in (RAW_PICKUP, RAW_DROPOFF)}
    )
    with pytest.raises(SchemaMismatchError):
        load_silver(tz_aware_df, YELLOW_SPEC, lake.silver, lake.quarantine)
    assert get_stored_counts(lake) == (1, 1)


def test_append_interrupted_between_tables_completes_exactly_once(
    lake, load, append, stopping_at
):
    load(make_trip(APRIL), make_trip())
    april_files = get_april_files(lake.silver)
    with stopping_at(Table, "add", call=2):
        append("june", make_trip(), REFUND_TRIP)
    append("june", make_trip(), REFUND_TRIP)
    assert append("june", make_trip(), REFUND_TRIP) == (0, 0)
    assert (
        get_stored_counts(lake) == (3, 1)
        and get_april_files(lake.silver) == april_files
    )


@pytest.mark.parametrize("amounts", [[30.0, 31.0], []])
def test_replace_month_leaves_other_partitions_unchanged(spark, lake, load, amounts):
    load(make_trip(APRIL), make_trip())
    april_files = get_april_files(lake.silver)
    replacement_df = make_raw_trips_df(
        spark,
        [
            REFUND_TRIP,
            make_trip(APRIL, total_amount=99.0),
            *(make_trip(total_amount=a) for a in amounts),
        ],
    )
    assert [
        replace_month(replacement_df, YELLOW_SPEC, lake.silver, 2023, 5)
        for _ in range(2)
    ] == [len(amounts)] * 2
    assert collect_sorted_rows(spark.table(lake.silver.name), "total_amount") == [
        (amount,) for amount in (20.0, *amounts)
    ]
    assert get_april_files(lake.silver) == april_files


def test_quality_gate_publishes_file_at_threshold_exactly_once(lake):
    write_parquet(
        f"{lake.landing.path}/at_limit.parquet", [make_trip()] * 9 + [REFUND_TRIP]
    )
    write_parquet(
        f"{lake.landing.path}/beyond.parquet", [make_trip()] * 8 + [REFUND_TRIP]
    )
    audit_table = lake.audit_table("verdicts")
    for _ in range(2):
        publish_passing_files(
            lake.landing.files(), YELLOW_SPEC, lake.silver, lake.quarantine, audit_table
        )
    assert collect_sorted_rows(audit_table.read()) == [
        ("at_limit", 10, 1, True),
        ("beyond", 9, 1, False),
    ]
    assert get_stored_counts(lake) == (9, 2)


def test_corrected_file_replaces_its_audit_quarantine_and_silver_rows(lake):
    def publish(valid_count: int, invalid_count: int) -> tuple:
        write_parquet(
            f"{lake.landing.path}/may.parquet",
            [make_trip()] * valid_count + [REFUND_TRIP] * invalid_count,
        )
        publish_passing_files(
            lake.landing.files(), YELLOW_SPEC, lake.silver, lake.quarantine, audit_table
        )
        compact(lake.silver)
        return *collect_sorted_rows(
            audit_table.read().where("source_table = 'may'")
        ), get_stored_counts(lake)

    audit_table = lake.audit_table("verdicts")
    write_parquet(
        f"{lake.landing.path}/other.parquet", [make_trip()] * 100 + [REFUND_TRIP] * 10
    )
    assert publish(5, 5) == (("may", 10, 5, False), (100, 15))
    assert publish(9, 1) == (("may", 10, 1, True), (109, 11))
    assert publish(5, 5) == (("may", 10, 5, False), (100, 15))


def test_replace_month_backs_up_old_partition(spark, lake, load):
    load(make_trip(APRIL), make_trip())
    replace_month(
        make_raw_trips_df(spark, [make_trip(total_amount=30.0)]),
        YELLOW_SPEC,
        lake.silver,
        2023,
        5,
    )
    [backup_dir] = Path(f"{lake.silver.path}.replaced").iterdir()
    assert collect_sorted_rows(
        spark.read.parquet(str(backup_dir)), "pickup_month", "total_amount"
    ) == [(5, 20.0)]


def test_upsert_rewrites_only_affected_file_in_partition(spark, lake):
    may_trips = [make_trip(datetime(2023, 5, day)) for day in range(1, 31)]
    table = lake.unique_trips
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "5"}):
        write_unique_trips(
            YELLOW_SPEC.passing(make_raw_trips_df(spark, may_trips), *ROUTE), table
        )
    files_before = data_files(table.path).items()
    late_df = make_raw_trips_df(
        spark, [may_trips[0], may_trips[9] | {"total_amount": 99.0}, make_trip()]
    )
    assert upsert_trips(YELLOW_SPEC.passing(late_df, *ROUTE), table, "late") == (1, 1)
    assert (
        len(files_before) >= 6
        and len(files_before - data_files(table.path).items()) == 1
    )
    assert collect_sorted_rows(table.read(), "total_amount") == [(20.0,)] * 30 + [
        (99.0,)
    ]


def test_upsert_rewrites_only_changed_partitions_and_is_idempotent(spark, lake):
    def make_valid_df(*trips):
        return YELLOW_SPEC.passing(make_raw_trips_df(spark, trips), *ROUTE)

    table = lake.unique_trips
    assert (
        write_unique_trips(
            make_valid_df(
                make_trip(APRIL), make_trip(), make_trip(), make_trip(vendorid=None)
            ),
            table,
        )
        == 1
    )
    april_files = get_april_files(table)
    updates_df = make_valid_df(
        make_trip(APRIL),
        make_trip(vendorid=None, total_amount=5.0),
        make_trip(OUT_OF_RANGE_PICKUP),
    )
    assert upsert_trips(updates_df, table, "first") == (1, 1)
    assert get_april_files(table) == april_files
    files_after_upsert = data_files(table.path)
    assert upsert_trips(updates_df, table, "second") == (0, 0)
    assert data_files(table.path) == files_after_upsert
    assert collect_sorted_rows(table.read(), "total_amount") == [
        (5.0,),
        (20.0,),
        (20.0,),
        (20.0,),
    ]


@pytest.mark.parametrize(
    "step",
    [
        (Table, "append_once", 1),
        (StagingArea, "finish", 1),
        (Table, "rewrite", 1),
        (StagingArea, "finish", 2),
    ],
)
def test_interrupted_replay_moves_repaired_rows_exactly_once(
    lake, load, stopping_at, step
):
    load(
        make_trip(),
        REFUND_TRIP,
        make_trip(passenger_count=0.0),
        make_trip(datetime(2023, 5, 1), seconds=-600),
    )
    with stopping_at(*step):
        replay_quarantine(YELLOW_SPEC, lake.silver, lake.quarantine)
    replay_quarantine(YELLOW_SPEC, lake.silver, lake.quarantine)
    assert collect_sorted_rows(
        replay_quarantine(YELLOW_SPEC, lake.silver, lake.quarantine), "dq_status"
    ) == [("FAIL",)]
    expected = [(4, APRIL, 1), (5, NOON, None), (5, NOON, 1)]
    assert (
        collect_sorted_rows(
            lake.silver.read(), "pickup_month", "pickup_datetime", "passenger_count"
        )
        == expected
    )


def test_append_between_interrupted_replay_and_retry_creates_no_duplicates(
    lake, load, append, stopping_at
):
    load(make_trip(), make_trip(passenger_count=0.0))
    with stopping_at(Table, "rewrite"):
        replay_quarantine(YELLOW_SPEC, lake.silver, lake.quarantine)
    append("meanwhile", make_trip(passenger_count=0.0), REFUND_TRIP)
    replay_quarantine(YELLOW_SPEC, lake.silver, lake.quarantine)
    assert get_stored_counts(lake) == (3, 1)


def test_append_stays_idempotent_after_quarantine_replay(lake, append):
    for _ in range(2):
        append("june", make_trip(), make_trip(passenger_count=0.0))
        replay_quarantine(YELLOW_SPEC, lake.silver, lake.quarantine)
    assert get_stored_counts(lake) == (2, 0)


def test_replay_keeps_row_with_uncastable_value_in_quarantine(spark, lake):
    raw_df = to_green_schema(
        make_raw_trips_df(spark, [make_trip(passenger_count=nan, seconds=-60)])
    )
    load_silver(raw_df, GREEN_SPEC, lake.silver, lake.quarantine)
    replay_quarantine(GREEN_SPEC, lake.silver, lake.quarantine)
    assert collect_sorted_rows(lake.quarantine.read(), "dq_failures") == [
        ("uncastable_value",)
    ]


@pytest.fixture
def fragmented(spark, lake) -> Table:
    lake.silver.overwrite(
        YELLOW_SPEC.passing(
            make_raw_trips_df(spark, [make_trip(APRIL), *[make_trip()] * 600])
        ).repartition(7)
    )
    return lake.silver


def test_compaction_distributes_identical_rows_evenly_and_skips_compact_partitions(
    fragmented,
):
    rows_before = collect_sorted_rows(fragmented.read())
    april_files = get_april_files(fragmented)
    [_, (may_bytes,)] = collect_sorted_rows(
        summarize_file_layout(fragmented), "file_bytes"
    )
    assert [
        compact(fragmented, target_file_bytes=may_bytes // 3 + 1) for _ in range(2)
    ] == [600, 0]
    assert collect_sorted_rows(
        summarize_file_layout(fragmented).drop("file_bytes")
    ) == [(2023, 4, 1, 1), (2023, 5, 600, 3)]
    assert max(
        collect_sorted_rows(
            fragmented.read().groupBy("_metadata.file_path").count(), "count"
        )
    ) < (260,)
    assert (
        collect_sorted_rows(fragmented.read()) == rows_before
        and get_april_files(fragmented) == april_files
    )


def test_compaction_merges_files_at_half_target_size_and_skips_files_near_target(
    spark, lake
):
    lake.silver.overwrite(
        YELLOW_SPEC.passing(make_raw_trips_df(spark, [make_trip()] * 600)).repartition(
            6
        )
    )
    [(total_bytes,)] = collect_sorted_rows(
        summarize_file_layout(lake.silver), "file_bytes"
    )
    assert [
        compact(lake.silver, target_bytes)
        for target_bytes in (total_bytes // 5, total_bytes // 3 + 1)
    ] == [0, 600]


def test_compaction_rename_count_is_independent_of_file_count(spark, lake, monkeypatch):
    def count_renames(num_files: int) -> int:
        lake.silver.overwrite(
            YELLOW_SPEC.passing(
                make_raw_trips_df(spark, [make_trip()] * 600)
            ).repartition(num_files)
        )
        move_calls.clear()
        assert compact(lake.silver) == 600
        return len(move_calls)

    move_calls, original_move = [], Storage.move
    monkeypatch.setattr(
        Storage, "move", lambda *args: move_calls.append(original_move(*args))
    )
    assert count_renames(3) == count_renames(30)


def test_interrupted_compaction_completes_on_next_run(fragmented, stopping_at):
    with stopping_at(StagingArea, "finish"):
        compact(fragmented)
    compact(fragmented)
    assert collect_sorted_rows(
        summarize_file_layout(fragmented).drop("file_bytes")
    ) == [(2023, 4, 1, 1), (2023, 5, 600, 1)]


def test_compaction_aborts_on_checksum_mismatch(fragmented, monkeypatch):
    files_before = data_files(fragmented.path)
    original_draft = Table.draft
    monkeypatch.setattr(
        Table,
        "draft",
        lambda table, df: original_draft(
            table, df.replace(20.0, 20.01, "total_amount")
        ),
    )
    with pytest.raises(RowMismatchError):
        compact(fragmented)
    assert data_files(fragmented.path) == files_before


@pytest.mark.parametrize(
    "step",
    [(Table, "append_once"), (StagingArea, "finish"), (Table, "drop_partitions")],
)
def test_interrupted_archiving_moves_out_of_period_trips_exactly_once(
    spark, lake, load, append, stopping_at, step
):
    load(
        make_trip(APRIL), make_trip(OUT_OF_RANGE_PICKUP), make_trip(OUT_OF_RANGE_PICKUP)
    )
    april_files = get_april_files(lake.silver)
    with stopping_at(*step):
        archive_out_of_period_trips(lake.silver, lake.archive, 2023, 1, 5)
    append("meanwhile", make_trip(OUT_OF_RANGE_PICKUP))
    archive_out_of_period_trips(lake.silver, lake.archive, 2023, 1, 5)
    assert archive_out_of_period_trips(lake.silver, lake.archive, 2023, 1, 5) == 0
    assert collect_sorted_rows(spark.table(lake.silver.name), "pickup_datetime") == [
        (APRIL,)
    ]
    assert (
        collect_sorted_rows(spark.table(lake.archive.name), "pickup_datetime")
        == [(OUT_OF_RANGE_PICKUP,)] * 3
    )
    assert get_april_files(lake.silver) == april_files


def test_reconciliation_detects_missing_row_and_one_cent_mismatch(spark):
    bronze_df = YELLOW_SPEC.conform(
        make_raw_trips_df(
            spark,
            [
                make_trip(),
                make_trip(APRIL),
                make_trip(OUT_OF_RANGE_PICKUP, total_amount=None),
            ],
        )
    )
    silver_df = YELLOW_SPEC.conform(
        make_raw_trips_df(spark, [make_trip(), make_trip(APRIL, total_amount=20.01)])
    )
    reconciliation_df = reconcile(bronze_df, {"silver": silver_df})
    assert collect_sorted_rows(reconciliation_df, "pickup_month", "balanced") == [
        (4, False),
        (5, True),
        (7, False),
    ]


def test_views_reflect_silver_updates_and_hourly_view_prunes_partitions(
    spark, lake, load
):
    load(make_trip())
    publish_views(lake, 2023, 5)
    assert collect_sorted_rows(get_dashboard_series(lake), "label", "average") == [
        ("12", 1.0),
        ("2023-05", 20.0),
    ]
    load(make_trip(APRIL, total_amount=7.0))
    assert collect_sorted_rows(get_dashboard_series(lake), "label", "average") == [
        ("2023-04", 7.0)
    ]
    plan = get_physical_plan(spark.table(lake.catalog_name(HOURLY_VIEW)))
    partition_filters = plan.partition("PartitionFilters")[2].partition("]")[0]
    assert "= 2023" in partition_filters and "= 5" in partition_filters


def test_monthly_totals_recover_from_nan_and_drop_empty_month(spark, tmp_path):
    def make_valid_df(*trips):
        return YELLOW_SPEC.passing(make_raw_trips_df(spark, trips))

    totals = MonthlyTotals(VersionedTable(spark, str(tmp_path)))
    assert totals.add(
        "start", make_valid_df(make_trip(total_amount=nan), make_trip(APRIL))
    )
    assert totals.replace_month(
        "may", make_valid_df(make_trip(), make_trip(OUT_OF_RANGE_PICKUP)), 2023, 5
    )
    assert totals.replace_month("april", make_valid_df(), 2023, 4)
    assert not totals.add("start", make_valid_df(make_trip()))
    assert collect_sorted_rows(totals.averages()) == [(2023, 5, 1, 1, 20.0)]


def test_star_schema_preserves_keys_and_facts_across_interrupted_and_repeated_loads(
    spark, lake, stopping_at
):
    def load_trips(load_number: int, *trips: dict) -> int:
        return star.load_star_schema(
            lake,
            YELLOW_SPEC.passing(make_raw_trips_df(spark, trips), *star.RAW_COLUMNS),
            zones_df,
            load_number,
        )

    zones_df = make_df(spark, locationid=[1], borough=["North"])
    dim_vendor = star.get_dimension_table(lake, "vendor")
    load_trips(1, make_trip(APRIL), make_trip(vendorid=None))
    members_before = collect_sorted_rows(dim_vendor.read())
    files_before = data_files(lake.trip_facts.path)
    with stopping_at(Table, "append_once"):
        load_trips(2, make_trip(vendorid=1), make_trip(vendorid=None))
    assert [
        load_trips(2, make_trip(vendorid=1), make_trip(vendorid=None)) for _ in range(2)
    ] == [2, 0]
    assert (
        set(members_before) < set(collect_sorted_rows(dim_vendor.read()))
        and files_before.items() < data_files(lake.trip_facts.path).items()
    )
    facts_df = lake.sql(
        "SELECT * FROM fact_trip JOIN dim_vendor ON vendor_key = member_key"
    )
    assert collect_sorted_rows(facts_df.groupBy("member", "first_load").count()) == [
        (None, 1, 2),
        ("1", 2, 1),
        ("2", 1, 1),
    ]
    star.validate_referential_integrity(lake)
    dim_vendor.rewrite(dim_vendor.read().where("member IS NOT NULL"))
    with pytest.raises(
        star.ReferentialIntegrityError, match="2 facts have the vendor_key"
    ):
        star.validate_referential_integrity(lake)
