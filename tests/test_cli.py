"""Test the CLI, its configuration, and end-to-end task runs against a lakehouse."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from meterlake.cli import main
from meterlake.lakehouse import Lakehouse, Settings
from meterlake.lakehouse.migration import migrate
from meterlake.queries import all_queries
from meterlake.tasks import UsageError, run_task
from tests.support import data_files, collect_sorted_rows, make_trip, write_parquet


@pytest.fixture
def config(lake, tmp_path) -> str:
    june_trips = [
        make_trip(datetime(2023, 6, 1)),
        make_trip(passenger_count=0.0, total_amount=50.0),
        make_trip(datetime(1999, 12, 31)),
    ]
    write_parquet(
        f"{lake.settings.offer_folder}/yellow_tripdata_2023-05.parquet",
        [make_trip(), make_trip(), make_trip(seconds=0)],
    )
    write_parquet(
        f"{lake.settings.offer_folder}/yellow_tripdata_2023-06.parquet", june_trips
    )
    path = tmp_path / "lakehouse.toml"
    config_keys = ("root", "offer_folder", "database")
    path.write_text(
        "".join(f'{key} = "{getattr(lake.settings, key)}"\n' for key in config_keys)
    )
    return str(path)


def test_tasks_run_end_to_end_from_initial_load_to_maintenance(spark, lake, config):
    def run_tasks(*tasks: str) -> list[tuple]:
        for task in tasks:
            main(["run", "--config", config, *task.split()])
        return collect_sorted_rows(
            spark.table(lake.catalog_name("monthly_average_total"))
        )

    assert run_tasks(
        "Extract 2023 1 5", "Bronze", "CheckRules", "Silver", "Gold 2023 5"
    ) == [(2023, 5, 20.0)]
    assert run_tasks("Extract 2023 6 6", "Append 2023 6") == [
        (1999, 12, 20.0),
        (2023, 5, 20.0),
        (2023, 6, 20.0),
    ]
    assert run_tasks("Replay", "Archive 2023 1 6", "Compact", "Append 2023 6") == [
        (2023, 5, 30.0),
        (2023, 6, 20.0),
    ]
    assert run_tasks("Replace 2023 5", "Deduplicate", "Merge 2023 6") == [
        (2023, 5, 20.0),
        (2023, 6, 20.0),
    ]
    tables = (
        lake.bronze,
        lake.silver,
        lake.quarantine,
        lake.archive,
        lake.unique_trips,
    )
    assert [spark.table(table.name).count() for table in tables] == [3, 3, 1, 1, 3]


def test_audits_are_persisted_and_sql_resolves_tables_in_new_catalog(
    spark, lake, config, tmp_path
):
    for task in ("Load 2023 5 6", "Archive 2023 1 6", "Audit", "Reconcile"):
        main(["run", "--config", config, *task.split()])
    spark.sql(f"DROP DATABASE {lake.settings.database} CASCADE")
    query = """
        SELECT (SELECT count(*) FROM taxi_silver) AS passed,
               (SELECT sum(failed_rows) FROM quality_rule_counts) AS failed,
               (SELECT every(balanced) FROM layer_reconciliation) AS balanced
    """
    main(["sql", "--config", config, "--output", str(tmp_path / "answer"), query])
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "answer"))) == [
        (3, 2, True)
    ]
    assert spark.catalog.currentDatabase() == "default"


def test_load_and_append_skip_file_ingested_by_full_load(lake, config):
    assert run_task(lake, "Load", "2023", "5", "5") == (2, 1)
    bronze_files = data_files(lake.bronze.path)
    assert run_task(lake, "Load", "2023", "5", "5") == (2, 1)
    assert run_task(lake, "Append", "2023", "5") == (0, 0)
    assert (
        data_files(lake.bronze.path) == bronze_files and lake.silver.read().count() == 2
    )


def test_overwrites_in_place_when_keep_replaced_is_disabled(spark, lake, config):
    no_backup_lake = Lakehouse(
        spark, replace(lake.settings, keep_replaced=False, rebalance_silver=True)
    )
    assert [
        run_task(no_backup_lake, "Load", "2023", "5", last_month)
        for last_month in ("5", "6")
    ] == [(2, 1), (4, 2)]
    assert spark.table(no_backup_lake.silver.name).count() == 4
    assert not list(Path(lake.settings.root).glob("*.*"))


def test_incremental_ingestion_applies_quality_gate(lake, config):
    run_task(lake, "Extract", "2023", "5", "5")
    assert run_task(lake, "BronzeAppend") == {"yellow_tripdata_2023-05": 3}
    assert run_task(lake, "Publish", "2023", "5") == (
        "yellow_tripdata_2023-05",
        3,
        1,
        False,
    )
    assert not lake.silver.exists() and lake.quarantine.read().count() == 1


def test_lakehouse_supports_green_fleet(spark, lake, folder_of):
    source_settings = {
        "offer_folder": folder_of("sf0.001"),
        "offer_pattern": "{source}_{year}_{month:02d}.parquet",
    }
    green_lake = Lakehouse(
        spark,
        replace(
            lake.settings, fleet="green", source="green_tripdata", **source_settings
        ),
    )
    for task in ("Extract 2023 5 5", "Stream", "Audit"):
        run_task(green_lake, *task.split())
    assert set(collect_sorted_rows(run_task(green_lake, "Reconcile"), "balanced")) == {
        (True,)
    }


def test_stream_task_loads_new_files_into_silver(lake, config):
    for last_month, expected_count in (("5", 2), ("6", 4), ("6", 4)):
        run_task(lake, "Extract", "2023", "5", last_month)
        run_task(lake, "Stream")
        assert lake.silver.read().count() == expected_count


@pytest.mark.parametrize(
    "tasks",
    [
        "Load 2023 5 6, Archive 2023 1 6, Load 2023 5 6",
        "Load 2023 5 6, Archive 2023 1 6, Load 2023 5 6, Archive 2023 1 6",
        "BronzeAppend, Stream",
        "BronzeAppend, Silver, Stream",
        "Stream, BronzeAppend, Append 2023 5",
        "Append 2023 5, Stream",
        "Deliver 2023 5, Deliver 2023 6, Archive 2023 1 6, Deliver 2023 6, BronzeAppend, Stream, Append 2023 6",
    ],
)
def test_loaders_do_not_duplicate_rows_in_any_order(lake, config, tasks):
    for task in ("Extract 2023 5 6", *tasks.split(",")):
        run_task(lake, *task.split())
    assert (
        lake.bronze.read().count() == 6
        and lake.archive.read_or_empty("none int").count() <= 1
    )
    assert set(collect_sorted_rows(run_task(lake, "Reconcile"), "balanced")) == {
        (True,)
    }


def test_stream_rejects_bronze_table_without_source_file_lineage(lake, config):
    run_task(lake, "Load", "2023", "5", "5")
    with pytest.raises(UsageError, match="full load"):
        run_task(lake, "Stream")


def test_republished_month_is_reingested_on_request_and_replaces_rows_in_all_layers(
    lake, config
):
    def run_tasks(*tasks: str) -> list[int]:
        for task in tasks:
            run_task(lake, *task.split())
        return [
            table.read().count()
            for table in (lake.bronze, lake.silver, lake.quarantine, lake.archive)
        ]

    assert run_tasks(
        "Extract 2023 5 6", "Deliver 2023 5", "Deliver 2023 6", "Archive 2023 1 6"
    ) == [6, 3, 2, 1]
    write_parquet(
        f"{lake.settings.offer_folder}/yellow_tripdata_2023-06.parquet",
        [make_trip(), make_trip()],
    )
    assert run_tasks("Extract 2023 6 6", "Deliver 2023 6") == [6, 3, 2, 1]
    assert run_tasks("Reland 2023 6", "Deliver 2023 6") == [5, 4, 1, 0]
    silver_files = data_files(lake.silver.path)
    assert (
        run_tasks("Reland 2023 6", "Deliver 2023 6") == [5, 4, 1, 0]
        and data_files(lake.silver.path) == silver_files
    )


def test_orc_lakehouse_runs_tasks_and_resolves_views_in_new_catalog(
    spark, lake, config
):
    settings = replace(lake.settings, table_format="orc")
    tasks = "Load 2023 5 5, Gold 2023 5, Extract 2023 6 6, Append 2023 6, Replay, Compact, Deduplicate, Merge 2023 6"
    for task in tasks.split(","):
        run_task(Lakehouse(spark, settings), *task.split())
    spark.sql(f"DROP DATABASE {settings.database} CASCADE")
    reopened_lake = Lakehouse(spark.newSession(), settings)
    assert collect_sorted_rows(
        reopened_lake.sql("SELECT * FROM hourly_average_passengers")
    ) == [(12, 1.0)]
    run_task(reopened_lake, "Archive", "2023", "5", "5")
    assert collect_sorted_rows(
        reopened_lake.sql("SELECT * FROM monthly_average_total")
    ) == [(2023, 5, 30.0)]
    for table in reopened_lake.stored_tables():
        assert {
            Path(file).suffix
            for file in reopened_lake.spark.table(table.name).inputFiles()
        } == {".orc"}


def test_migration_preserves_load_history_archived_rows_and_views(
    spark, lake, config, tmp_path
):
    for task in ("Load 2023 5 6", "Archive 2023 1 6", "Gold 2023 5"):
        run_task(lake, *task.split())
    original_files = data_files(lake.settings.root)
    migrated_lake = migrate(lake, str(tmp_path / "moved"), "orc")
    run_task(migrated_lake, "Extract", "2023", "6", "6")
    assert run_task(migrated_lake, "Append", "2023", "6") == (0, 0)
    assert set(
        collect_sorted_rows(run_task(migrated_lake, "Reconcile"), "balanced")
    ) == {(True,)}
    assert {
        Path(file).suffix
        for file in migrated_lake.sql(
            "SELECT * FROM monthly_average_total"
        ).inputFiles()
    } == {".orc"}
    assert (
        data_files(lake.settings.root) == original_files
        and migrated_lake.saved_views() == lake.saved_views()
    )
    with pytest.raises(ValueError, match="root of its own"):
        migrate(migrated_lake, str(tmp_path), "parquet")


def test_expired_task_lists_backups_past_retention(spark, lake, config):
    for _ in range(2):
        run_task(lake, "Load", "2023", "5", "5")
    [backup_dir] = Path(f"{lake.silver.path}.replaced").iterdir()
    expired_dir = backup_dir.rename(backup_dir.with_name("20200101T000000-old"))
    assert (
        collect_sorted_rows(run_task(lake, "Expired"))
        == [(lake.silver.path, str(expired_dir))]
        and expired_dir.exists()
    )


@pytest.mark.parametrize(
    "task",
    ["", "Platinum", "silver", "Extract 2023 1", "Extract 2023 May 6", "Bronze 1"],
)
def test_rejects_missing_or_invalid_task(config, task):
    with pytest.raises(SystemExit) as exc_info:
        main(["run", "--config", config, *task.split()])
    assert exc_info.value.code == 2


def test_cli_lists_queries_and_shows_or_writes_results(
    spark, folder_of, tmp_path, capsys
):
    main(["list"])
    main(["query", "monthly_average_total", folder_of("spotless")])
    stdout = capsys.readouterr().out
    assert (
        all(name in stdout for name in all_queries())
        and "|average_total_amount|" in stdout
    )
    main(
        [
            "query",
            "hourly_average_passengers",
            folder_of("spotless"),
            "--output",
            str(tmp_path / "answer"),
        ]
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "answer"))) == [
        (12, 1.0)
    ]


def test_example_config_matches_defaults():
    example = Settings.from_file(
        str(Path(__file__).parents[1] / "lakehouse.example.toml")
    )
    assert example == Settings(root=example.root, offer_folder=example.offer_folder)


@pytest.mark.parametrize(
    "silver_folder", ["", "/", "bronze", "landing/silver", "../elsewhere"]
)
def test_rejects_conflicting_layer_paths(silver_folder):
    with pytest.raises(ValueError, match="folder of its own"):
        Settings(root="/lake", silver_folder=silver_folder)


def test_rejects_root_with_glob_characters():
    with pytest.raises(ValueError, match="patterns"):
        Settings(root="/lake[1]")


def test_rejects_unknown_setting(tmp_path):
    (tmp_path / "typo.toml").write_text('root = "/lake"\nsliver_folder = "silver"\n')
    with pytest.raises(ValueError, match="sliver_folder"):
        Settings.from_file(str(tmp_path / "typo.toml"))
