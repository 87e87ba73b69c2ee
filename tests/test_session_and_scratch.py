"""Tests that the library restores the caller's session config and cleans up only its own scratch tables."""

import tempfile
from types import SimpleNamespace

import pytest

from meterlake.lakehouse.trial import tidying_up, create_sandbox_lakehouse
from meterlake.session import default_setting, session_settings
from meterlake.sources.scratch import materialize, scratch_folder
from tests.support import data_files, make_df, collect_sorted_rows

CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_default_setting_persists_until_last_overlapping_context_exits(spark):
    first = default_setting(spark, CONFIG_KEY, "5")
    second = default_setting(spark, CONFIG_KEY, "5")
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(CONFIG_KEY) == "5"
    assert spark.conf.get(CONFIG_KEY, None) is None


def test_default_setting_does_not_override_explicit_config(spark):
    with session_settings(spark, {CONFIG_KEY: "0"}):
        with default_setting(spark, CONFIG_KEY, "5"):
            assert spark.conf.get(CONFIG_KEY) == "0"
        assert spark.conf.get(CONFIG_KEY, None) == "0"


def test_scratch_folder_requires_checkpoint_dir_unless_session_is_local():
    def make_stub_session(master: str, settings: dict[str, str]) -> SimpleNamespace:
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    checkpoint_conf = {"spark.checkpoint.dir": "hdfs:///shared/"}
    assert scratch_folder(
        make_stub_session("yarn", checkpoint_conf), "step"
    ).startswith("hdfs:///shared/meterlake/step-")
    assert scratch_folder(make_stub_session("local[2]", {}), "step").startswith(
        tempfile.gettempdir()
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(make_stub_session("yarn", {}), "step")


def test_cleanup_removes_only_resources_created_in_its_context(spark):
    existing_df = materialize(make_df(spark, value=[1]))
    with tidying_up(spark):
        lake = create_sandbox_lakehouse(spark, "", registered=True)
        lake.bronze.overwrite(existing_df)
        assert data_files(lake.settings.root)
    assert not data_files(lake.settings.root) and not spark.catalog.databaseExists(
        lake.settings.database
    )
    assert collect_sorted_rows(existing_df) == [(1,)]
