"""Fixtures shared by all tests."""

import itertools
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from meterlake.lakehouse import Lakehouse, Settings
from tests import made_up_tables
from tests.support import get_data_dir, create_local_session

_SYNTHETIC_DATA_WRITERS = {
    "awkward": made_up_tables.write_awkward_folder,
    "in_parts": made_up_tables.write_awkward_folder_in_parts,
    "spotless": made_up_tables.write_spotless_folder,
    "empty": made_up_tables.write_empty_folder,
}


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing any cleanup in ``except Exception`` handlers."""


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = create_local_session(tmp_path_factory.mktemp("spark"))
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def folder_of(tmp_path_factory) -> Callable[[str], str]:
    """Return a function that resolves a scale factor (``sf0.01``) or synthetic dataset (``awkward``) to its directory."""
    synthetic_dirs = {
        name: write(tmp_path_factory.mktemp(name))
        for name, write in _SYNTHETIC_DATA_WRITERS.items()
    }
    return lambda name: synthetic_dirs.get(name) or get_data_dir(name)


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    """Create an empty lakehouse with an isolated database. Its path contains a space, as real paths sometimes do."""
    root = str(tmp_path / "the lake")
    database = f"test_{uuid.uuid4().hex}"
    return Lakehouse(
        spark,
        Settings(root=root, offer_folder=str(tmp_path / "offer"), database=database),
    )


@pytest.fixture
def stopping_at():
    """Return a context manager that simulates a crash just before the ``call``-th invocation of a method."""

    @contextmanager
    def inject_crash(owner: type, method: str, call: int = 1) -> Iterator[None]:
        original = getattr(owner, method)
        call_counter = itertools.count(1)

        def crash_on_nth_call(*args, **kwargs):
            if next(call_counter) == call:
                raise SimulatedCrash
            return original(*args, **kwargs)

        with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(owner, method, crash_on_nth_call)
            yield

    return inject_crash
