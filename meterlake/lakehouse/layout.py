"""Lakehouse configuration, storage layout and catalog names."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.quoting import (
    looks_like_glob,
    quoted_name,
    quote_string_literal,
)
from meterlake.session import run_concurrently
from meterlake.sources.landing import LandingFolder
from meterlake.sources.storage import Storage
from meterlake.sources.tables import Table
from meterlake.trips import FLEETS, MONTH


@dataclass(frozen=True)
class Settings:
    """Configuration for a lakehouse. Layer folders are relative to ``root``.

    ``offer_folder`` contains the publisher's monthly source files, named according to ``offer_pattern``.
    ``fleet`` selects the column mapping. Tables are registered in ``database``; an empty value disables registration.
    ``rebalance_silver`` adds a shuffle to every silver write to produce evenly sized files that need no compaction.
    ``keep_replaced`` swaps in a rebuilt layer by renaming and keeps a backup; otherwise Spark overwrites in place.
    Backups older than ``replaced_days`` are listed for removal. All tables use ``table_format``.
    Each source file transfer is attempted up to ``transfer_attempts`` times, ``transfer_pause_seconds`` apart.
    """

    root: str
    offer_folder: str = ""
    offer_pattern: str = "{source}_{year}-{month:02d}.parquet"
    source: str = "yellow_tripdata"
    fleet: str = "yellow"
    database: str = "default"
    table_format: str = "parquet"
    rebalance_silver: bool = False
    keep_replaced: bool = True
    replaced_days: float = 7
    transfer_attempts: int = 3
    transfer_pause_seconds: float = 5
    landing_folder: str = "landing"
    bronze_folder: str = "bronze"
    silver_folder: str = "silver"
    quarantine_folder: str = "quarantine"
    archive_folder: str = "archive"
    unique_trips_folder: str = "unique_trips"
    facts_folder: str = "trip_facts"
    gold_folder: str = "gold"
    audit_folder: str = "audit"
    views_folder: str = "views"
    streams_folder: str = "streams"

    def __post_init__(self) -> None:
        if self.fleet not in FLEETS:
            raise ValueError(
                f"fleet must be one of {', '.join(FLEETS)}, got {self.fleet!r}"
            )
        if (
            self.transfer_attempts < 1
            or min(self.transfer_pause_seconds, self.replaced_days) < 0
        ):
            raise ValueError(
                "a transfer needs at least one attempt, and no length of time may be negative"
            )
        layers = [
            f.name
            for f in fields(self)
            if f.name.endswith("_folder") and f.name != "offer_folder"
        ]
        folders = sorted(getattr(self, layer).strip("/") + "/" for layer in layers)
        has_invalid_path = any(
            part in ("", ".", "..")
            for folder in folders
            for part in folder[:-1].split("/")
        )
        if (
            not self.root
            or has_invalid_path
            or any(curr.startswith(prev) for prev, curr in zip(folders, folders[1:]))
        ):
            raise ValueError(
                "every layer needs a folder of its own below the root, since writes replace whole folders"
            )
        if any(map(looks_like_glob, [self.root, *folders])):
            raise ValueError(
                "the root and the folders must not look like path patterns"
            )

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        """Load settings from a TOML file whose keys match the field names."""
        with open(path, "rb") as file:
            config = tomllib.load(file)
        if unknown_keys := set(config) - {field.name for field in fields(cls)}:
            raise ValueError(
                f"{path} has unknown settings: {', '.join(sorted(unknown_keys))}"
            )
        if "root" not in config:
            raise ValueError(f"{path} must set root")
        return cls(**config)


class Lakehouse:
    """Stateless access to the tables of a lakehouse. Jobs exchange data only through storage."""

    def __init__(self, spark: SparkSession, settings: Settings) -> None:
        self.spark = spark
        self.settings = settings
        self.spec, self.bronze_columns = FLEETS[settings.fleet]
        self.landing = LandingFolder(spark, self._path(settings.landing_folder))
        self.bronze = self._layer(settings.bronze_folder, "taxi_bronze")
        self.silver = self._layer(
            settings.silver_folder, "taxi_silver", MONTH, settings.rebalance_silver
        )
        self.quarantine = self._layer(settings.quarantine_folder, "taxi_quarantine")
        self.archive = self._layer(settings.archive_folder, "taxi_archive", MONTH)
        self.unique_trips = self._layer(
            settings.unique_trips_folder, "taxi_unique_trips", MONTH
        )
        self.trip_facts = self._layer(settings.facts_folder, "fact_trip", MONTH)
        if settings.database and not spark.catalog.databaseExists(settings.database):
            location = quote_string_literal(self._path("catalog"))
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted_name(settings.database)} LOCATION {location}"
            )

    def catalog_name(self, name: str) -> str | None:
        """Return the qualified name of a table or view, or ``None`` if no database is configured."""
        return (
            f"{quoted_name(self.settings.database)}.{quoted_name(name)}"
            if self.settings.database
            else None
        )

    def gold_table(self, name: str) -> Table:
        """Return a summary table in the gold layer."""
        return self._summary(self.settings.gold_folder, name)

    def audit_table(self, name: str) -> Table:
        """Return an audit table, which records a job's results and decisions."""
        return self._summary(self.settings.audit_folder, name)

    def stored_tables(self) -> list[Table]:
        """Return all tables that exist in storage, including gold and audit tables."""
        tables = [
            self.bronze,
            self.silver,
            self.quarantine,
            self.archive,
            self.unique_trips,
            self.trip_facts,
        ]
        tables += map(self.gold_table, self._table_names(self.settings.gold_folder))
        tables += map(self.audit_table, self._table_names(self.settings.audit_folder))
        return [table for table in tables if table.exists()]

    def saved_views(self) -> dict[str, str]:
        """Return each saved view's SQL by view name. ``{silver}`` is a placeholder for the silver table's name."""
        storage = Storage(self.spark)
        versions = storage.entries(self._path(self.settings.views_folder))
        return storage.read_json(versions[-1].path) if versions else {}

    def save_views(self, statements: Mapping[str, str]) -> None:
        """Create views and persist their definitions so that later sessions can recreate them."""
        if not self.settings.database:
            raise ValueError("views need a database in which silver is registered")
        self.silver.register()
        self._define_views(statements)
        if not statements.items() <= (saved := self.saved_views()).items():
            storage = Storage(self.spark)
            folder = self._path(self.settings.views_folder)
            storage.write_json(
                f"{folder}/{len(storage.entries(folder)):010d}.json",
                {**saved, **statements},
            )

    def register(self) -> None:
        """Register all stored tables and saved views, for example in a fresh catalog, without reading any rows."""
        if self.settings.database:
            run_concurrently(self.spark, Table.register, self.stored_tables())
            self._define_views(self.saved_views())

    def sql(self, statement: str) -> DataFrame:
        """Run SQL that references stored tables and saved views by their unqualified names."""
        self.register()
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.settings.database)
        try:
            return self.spark.sql(statement)
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def stream_checkpoint(self, name: str) -> str:
        """Return the checkpoint location for a streaming query."""
        return f"{self._path(self.settings.streams_folder)}/{name}"

    def _layer(
        self,
        folder: str,
        name: str,
        partition_by: tuple[str, ...] = (),
        rebalance: bool = False,
    ) -> Table:
        path = self._path(folder)
        keep_replaced = self.settings.keep_replaced
        file_format = self.settings.table_format
        return Table(
            self.spark,
            path,
            partition_by,
            self.catalog_name(name),
            rebalance,
            keep_replaced,
            file_format,
        )

    def _summary(self, folder: str, name: str) -> Table:
        path = f"{self._path(folder)}/{name}"
        return Table(
            self.spark,
            path,
            name=self.catalog_name(name),
            format=self.settings.table_format,
        )

    def _define_views(self, statements: Mapping[str, str]) -> None:
        for name, statement in statements.items():
            query = statement.replace("{silver}", self.silver.name)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.catalog_name(name)} AS {query}"
            )

    def _table_names(self, folder: str) -> list[str]:
        return [
            entry.name
            for entry in Storage(self.spark).entries(self._path(folder))
            if entry.name.isidentifier()
        ]

    def _path(self, folder: str) -> str:
        return f"{self.settings.root.rstrip('/')}/{folder.strip('/')}"
