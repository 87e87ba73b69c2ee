"""Input tables for the built-in queries, stored as one ``NAME.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from meterlake.sources.landing import SUFFIX, LandingFile, LandingFolder
from meterlake.trips import YELLOW_SPEC

RAW_TRIPS = "raw_trips"
MAY = "yellow_tripdata_2023_05"
JUNE = "yellow_tripdata_2023_06"
JULY = "yellow_tripdata_2023_07"
GREEN_MAY = "green_tripdata_2023_05"
YELLOW_FILES = (MAY, JUNE, JULY)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}{SUFFIX}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table without transformations."""
    return spark.read.parquet(table_path(data_dir, name))


def read_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the uncleaned bronze table written by previous loads."""
    return read_table(spark, data_dir, RAW_TRIPS)


def read_valid_trips(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Read the bronze rows that pass validation, with the silver columns plus the raw ``extra_columns``."""
    return YELLOW_SPEC.passing(read_raw_trips(spark, data_dir), *extra_columns)


def taxi_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone lookup table, which has one row per ``locationid``."""
    return read_table(spark, data_dir, "taxi_zones")


def open_landing_folder(
    spark: SparkSession, data_dir: str, *names: str
) -> LandingFolder:
    """Open the named tables as a :class:`LandingFolder` without copying them."""
    return LandingFolder(spark, data_dir, names)


def open_landing_file(spark: SparkSession, data_dir: str, name: str) -> LandingFile:
    """Open a table as a :class:`LandingFile` without copying it."""
    return LandingFolder(spark, data_dir).open([name])[0]
