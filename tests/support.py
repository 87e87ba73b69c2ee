"""Build small trip tables, and compare Spark results with DuckDB."""

import io
import math
import os
from collections.abc import Callable, Iterable, Mapping
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from meterlake.sql_definitions import inline_trip_views

TIMESTAMP_TYPE = pa.timestamp("us")
NOON = datetime(2023, 5, 10, 12)

RAW_SCHEMA = pa.schema(
    {
        "vendorid": pa.int64(),
        "tpep_pickup_datetime": TIMESTAMP_TYPE,
        "tpep_dropoff_datetime": TIMESTAMP_TYPE,
        "passenger_count": pa.float64(),
        "trip_distance": pa.float64(),
        "ratecodeid": pa.float64(),
        "store_and_fwd_flag": pa.string(),
        "pulocationid": pa.int64(),
        "dolocationid": pa.int64(),
        "payment_type": pa.int64(),
        "fare_amount": pa.float64(),
        "extra": pa.float64(),
        "mta_tax": pa.float64(),
        "tip_amount": pa.float64(),
        "tolls_amount": pa.float64(),
        "improvement_surcharge": pa.float64(),
        "total_amount": pa.float64(),
        "congestion_surcharge": pa.float64(),
        "airport_fee": pa.float64(),
    }
)

_SPARK_TYPES = {
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR[]": "array<string>",
}


def create_local_session(base_dir: Path) -> SparkSession:
    """Create a local session in a time zone with DST to expose time zone dependencies. Tasks get two attempts."""
    return (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .config("spark.driver.memory", "4g")
        .config("spark.sql.maxMetadataStringLength", "2000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


def get_data_dir(scale: str) -> str:
    """Return the shared test data directory for a scale factor such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_trip(
    pickup: datetime | None = NOON, seconds: float | None = 900, **overrides
) -> dict:
    """Build a synthetic raw trip, applying ``overrides`` to defaults that pass every validation rule."""
    dropoff = None if seconds is None else (pickup or NOON) + timedelta(seconds=seconds)
    values = (
        2,
        pickup,
        dropoff,
        1.0,
        2.5,
        1.0,
        "N",
        1,
        2,
        1,
        12.0,
        1.0,
        0.5,
        3.0,
        0.0,
        1.0,
        20.0,
        2.5,
        0.0,
    )
    unknown_columns = set(overrides) - set(RAW_SCHEMA.names)
    assert not unknown_columns, unknown_columns
    return dict(zip(RAW_SCHEMA.names, values)) | overrides


def write_parquet(
    path: Path | str, rows: Iterable[Mapping], schema: pa.Schema = RAW_SCHEMA
) -> str:
    """Write rows to a single Parquet file, matching the source data layout."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
    return str(path)


def make_raw_trips_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame with the raw trip schema."""
    return _from_arrow(spark, pa.Table.from_pylist(list(rows), RAW_SCHEMA))


def to_green_schema(raw_df: DataFrame) -> DataFrame:
    """Rename the timestamp columns to match the green taxi schema."""
    return raw_df.toDF(*(name.replace("tpep", "lpep") for name in raw_df.columns))


def make_df(spark: SparkSession, **columns: list) -> DataFrame:
    """Create a DataFrame from lists of column values, using Arrow type inference."""
    return _from_arrow(spark, pa.table(columns))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        zip(*(column.to_pylist() for column in table.columns)), key=_row_sort_key
    )


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``explain`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def capture_physical_plans(job: Callable[[], DataFrame]) -> str:
    """Run a job and return the physical plans of its intermediate writes and its result."""

    def record_plan(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    plans = []
    original_init = DataFrameWriter.__init__
    with patch.object(DataFrameWriter, "__init__", record_plan):
        plans.append(get_physical_plan(job()))
    return "\n".join(plans)


def data_files(directory: str) -> dict[str, int]:
    """Map the Parquet files under a directory to their modification times, to detect whether a job changed them."""
    parquet_files = (
        path for path in Path(directory).rglob("*.parquet") if path.is_file()
    )
    return {
        str(path.relative_to(directory)): path.stat().st_mtime_ns
        for path in parquet_files
    }


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    # Parquet statistics exclude NaN, so optimizations based on them give wrong results for columns containing NaN.
    connection.execute("SET disabled_optimizers = 'statistics_propagation'")
    return connection


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query against the shared trip views and return its rows."""
    return connect_duckdb(data_dir).sql(inline_trip_views(query)).fetchall()


def assert_matches_sql(actual_df: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame matches a DuckDB query in column names, column types, column order and rows."""
    expected = connect_duckdb(data_dir).sql(query)
    assert actual_df.dtypes == [
        (name, _SPARK_TYPES[str(dtype)])
        for name, dtype in zip(expected.columns, expected.types)
    ]
    assert_same_rows(collect_sorted_rows(actual_df), expected.fetchall())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, including duplicates, within floating-point tolerance."""
    actual = sorted(actual, key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _from_arrow(spark: SparkSession, table: pa.Table) -> DataFrame:
    return spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted


def _row_sort_key(row: tuple) -> tuple:
    def value_sort_key(value) -> tuple:
        if value is None or value != value:
            return (0 if value is None else 2, 0)
        return (1, round(value, 7) if isinstance(value, float) else value)

    return tuple(map(value_sort_key, row))
