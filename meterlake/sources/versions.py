"""A table that keeps every load as a numbered version, for auditing and for rolling back overwrites."""

import logging
from dataclasses import asdict, dataclass
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from meterlake.sources.storage import OwnFolder, Storage
from meterlake.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Version:
    """An entry in a table's history. ``folder`` is its immutable data directory."""

    number: int
    operation: str
    rows_written: int
    folder: str
    load_id: str | None
    committed_at: str


class ExpiryResult(NamedTuple):
    """The files and bytes freed by an expiry, plus unreferenced directories left because another run wrote them."""

    files_freed: int
    bytes_freed: int
    left_to_remove: list[str]


class VersionExpiredError(LookupError):
    """Raised when a version is still in the history but its data can no longer be read."""


class VersionedTable:
    """A table with atomic versions: each write populates a new directory and then commits a history entry."""

    def __init__(
        self, spark: SparkSession, path: str, file_format: str = "parquet"
    ) -> None:
        self._spark = spark
        self._path = path.rstrip("/")
        self._format = file_format
        self._storage = Storage(spark)
        self._own_folders: dict[str, OwnFolder] = {}

    def history(self) -> list[Version]:
        """Return all versions, oldest first."""
        entries = self._storage.entries(f"{self._path}/history")
        return [Version(**self._storage.read_json(entry.path)) for entry in entries]

    def version(self, number: int | None = None) -> Version:
        """Return the history entry for a version, defaulting to the latest."""
        number = self._next_number() - 1 if number is None else number
        if not self._storage.exists(self._entry(number)):
            raise LookupError(f"{self._path} has no version {number}")
        return Version(**self._storage.read_json(self._entry(number)))

    def read(self, number: int | None = None) -> DataFrame:
        """Read a version of the table, defaulting to the latest."""
        return self._table(self._readable(number).folder).read()

    def write(self, df: DataFrame, load_id: str | None = None) -> Version:
        """Write ``df`` as the next version. It can have any schema and may be derived from earlier versions."""
        owned_dir = self._storage.new_folder(f"{self._path}/data")
        folder = owned_dir.path.removeprefix(f"{self._path}/")
        self._own_folders[folder] = owned_dir
        return self._commit("WRITE", self._table(folder).overwrite(df), folder, load_id)

    def restore(self, number: int) -> Version:
        """Restore an earlier version as the latest. The new entry references its files; no data is read or copied."""
        version = self._readable(number)
        return self._commit("RESTORE", version.rows_written, version.folder, None)

    def first_readable(self) -> int:
        """Return the lowest version number that has not expired."""
        expiry_markers = self._storage.entries(f"{self._path}/expiries")
        return self._storage.read_json(expiry_markers[-1].path) if expiry_markers else 0

    def expire(self, keep: int) -> ExpiryResult:
        """Expire all but the latest ``keep`` versions and delete files that no retained version references.

        History entries are preserved. Only directories written by this instance are deleted. Paths read from storage
        are never deleted; they are reported for the storage owner to clean up.
        """
        if keep < 1:
            raise ValueError("at least one version must be kept")
        history = self.history()
        if (first_retained := len(history) - keep) > self.first_readable():
            self._storage.write_json(
                f"{self._path}/expiries/{first_retained:010d}.json", first_retained
            )
        retained_dirs = {version.folder for version in history[self.first_readable() :]}
        file_sizes, left_to_remove = [], []
        for folder in sorted({version.folder for version in history} - retained_dirs):
            if owned_dir := self._own_folders.pop(folder, None):
                file_sizes += [
                    file.size for file in self._storage.entries(owned_dir.path)
                ]
                owned_dir.remove()
            elif self._storage.exists(path := f"{self._path}/{folder}"):
                left_to_remove.append(path)
        result = ExpiryResult(len(file_sizes), sum(file_sizes), left_to_remove)
        log.info("expired old versions of %s: %s", self._path, result)
        return result

    def _readable(self, number: int | None) -> Version:
        if (version := self.version(number)).number < self.first_readable():
            raise VersionExpiredError(f"version {number} of {self._path} has expired")
        return version

    def _table(self, folder: str) -> Table:
        return Table(self._spark, f"{self._path}/{folder}", format=self._format)

    def _commit(
        self, operation: str, rows_written: int, folder: str, load_id: str | None
    ) -> Version:
        version = Version(
            self._next_number(),
            operation,
            rows_written,
            folder,
            load_id,
            datetime.now(UTC).isoformat(),
        )
        self._storage.write_json(self._entry(version.number), asdict(version))
        return version

    def _next_number(self) -> int:
        return len(self._storage.entries(f"{self._path}/history"))

    def _entry(self, number: int) -> str:
        return f"{self._path}/history/{number:010d}.json"
