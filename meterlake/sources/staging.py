"""Commit table changes using a write-ahead manifest and renames, so an interrupted commit can always be resumed.

New files are fully written to ``TABLE.staging``. A manifest there then records the paths to add and remove before
anything is renamed. Removed data is backed up in ``TABLE.replaced``.
Like Spark's streaming checkpoints, this requires a file system with atomic renames.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import NamedTuple

from meterlake.sources.storage import OwnFolder, Storage

WHOLE_TABLE = ""

_PLANNED_MARKER = "_planned.json"
_DONE_MARKER = "_done.json"
_TIMESTAMP_FORMAT = "%Y%m%dT%H%M%S"

log = logging.getLogger(__name__)


class StagedChange(NamedTuple):
    """The staging directory for one change, containing its manifest and new files."""

    folder: str

    @property
    def new_files(self) -> str:
        """The output directory for new files, with the same layout as the table."""
        return f"{self.folder}/new"


class StagingArea:
    """The staging area for one table. Added and removed paths are relative to the table root."""

    def __init__(self, storage: Storage, table_path: str) -> None:
        self._storage = storage
        self._table = table_path.rstrip("/")

    @contextmanager
    def change(self) -> Iterator[StagedChange]:
        """Begin a staged change. Its directory is deleted on exit unless it is needed to resume the commit."""
        folder = self._storage.new_folder(
            f"{self._table}.staging", prefix=f"{datetime.now(UTC):{_TIMESTAMP_FORMAT}}-"
        )
        try:
            yield StagedChange(folder.path)
        except Exception:
            self._discard(folder)
            raise
        self._discard(folder)

    def new_paths(self, change: StagedChange, prefix: str = "") -> Iterator[str]:
        """Yield the minimal set of paths covering all staged data files. New directories are yielded as one path."""
        for entry in self._storage.entries(f"{change.new_files}/{prefix}"):
            path = prefix + entry.name
            if entry.is_folder and self._storage.exists(f"{self._table}/{path}"):
                yield from self.new_paths(change, f"{path}/")
            else:
                yield path

    def commit(
        self,
        change: StagedChange,
        to_add: Sequence[str],
        to_remove: Sequence[str],
        keep: bool = True,
    ) -> None:
        """Move ``to_remove`` out of the table, then move ``to_add`` in from staging.

        A path in both lists is removed just before it is replaced, so only one such partition is unavailable at a time.
        Pass ``keep=False`` to skip the backup only if the caller wrote the removed data in the same run.
        """
        existing_paths = [
            path for path in to_remove if self._storage.exists(f"{self._table}/{path}")
        ]
        manifest = {"leaving": existing_paths, "entering": list(to_add), "keep": keep}
        self._storage.write_json(f"{change.folder}/{_PLANNED_MARKER}", manifest)
        self.finish(change)

    def replaced_before(self, cutoff: datetime) -> list[str]:
        """Return the backup directories for data replaced before ``cutoff``."""
        timestamp = f"{cutoff.astimezone(UTC):{_TIMESTAMP_FORMAT}}"
        return [
            entry.path
            for entry in self._storage.entries(f"{self._table}.replaced")
            if entry.name < timestamp
        ]

    def unfinished(self) -> list[StagedChange]:
        """Return the changes that have a manifest but were not fully committed."""
        folders = (
            entry.path for entry in self._storage.entries(f"{self._table}.staging")
        )
        return [
            StagedChange(folder)
            for folder in folders
            if self._storage.exists(f"{folder}/{_PLANNED_MARKER}")
        ]

    def finish(self, change: StagedChange) -> None:
        """Apply a change's manifest. Renames whose destination exists are skipped as already applied."""
        manifest = self._storage.read_json(f"{change.folder}/{_PLANNED_MARKER}")
        keep = manifest.get("keep", True)
        to_remove = set(manifest["leaving"])
        backup_dir = (
            f"{self._table}.replaced/{change.folder.rpartition('/')[2]}"
            if keep
            else f"{change.folder}/old"
        )
        self._move_missing(
            sorted(to_remove - set(manifest["entering"])), self._table, backup_dir
        )
        for path in manifest["entering"]:
            self._move_missing(
                [path] if path in to_remove else [], self._table, backup_dir
            )
            self._move_missing([path], change.new_files, self._table)
        self._storage.move(
            f"{change.folder}/{_PLANNED_MARKER}", f"{change.folder}/{_DONE_MARKER}"
        )
        if to_remove and keep:
            log.info("what left %s is kept in %s", self._table, backup_dir)

    def _move_missing(
        self, paths: Sequence[str], source: str, destination: str
    ) -> None:
        for path in paths:
            if not self._storage.exists(f"{destination}/{path}"):
                self._storage.move(f"{source}/{path}", f"{destination}/{path}")

    def _discard(self, folder: OwnFolder) -> None:
        if not self._storage.exists(f"{folder.path}/{_PLANNED_MARKER}"):
            folder.remove()
