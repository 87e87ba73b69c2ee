"""List and rename files and manage small JSON markers on any file system accessible to the session.

Uses the Hadoop FileSystem API, so paths and credentials resolve the same way as for Spark's readers.
"""

import json
import uuid
from collections.abc import Iterator
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """File or directory metadata, with size in bytes and modification time in epoch milliseconds."""

    name: str
    path: str
    is_folder: bool
    size: int
    modified: int


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers ignore files with this name."""
    return name.startswith(("_", "."))


class Storage:
    """File system operations using a session's Hadoop configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def entry(self, path: str) -> FileEntry:
        """Return the metadata for ``path``."""
        fs, target = self._resolve(path)
        status = fs.getFileStatus(target)
        return FileEntry(
            target.getName(),
            path,
            status.isDirectory(),
            status.getLen(),
            status.getModificationTime(),
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        fs, hadoop_path = self._resolve(path)
        return fs.makeQualified(hadoop_path).toString()

    def entries(self, directory: str, hidden: bool = False) -> list[FileEntry]:
        """List ``directory`` non-recursively, sorted by name. Set ``hidden`` to include names that Spark ignores."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.exists(hadoop_path):
            return []
        items = []
        for status in fs.listStatus(hadoop_path):
            name = status.getPath().getName()
            if hidden or not is_hidden(name):
                path = f"{directory.rstrip('/')}/{name}"
                items.append(
                    FileEntry(
                        name,
                        path,
                        status.isDirectory(),
                        status.getLen(),
                        status.getModificationTime(),
                    )
                )
        return sorted(items)

    def data_files(self, directory: str) -> Iterator[str]:
        """Recursively yield non-hidden file paths relative to ``directory``. Subdirectories are listed lazily."""
        for entry in self.entries(directory):
            if entry.is_folder:
                yield from (
                    f"{entry.name}/{name}" for name in self.data_files(entry.path)
                )
            else:
                yield entry.name

    def move(self, source: str, destination: str) -> None:
        """Rename a file or directory. Raise ``FileExistsError`` if the destination exists."""
        fs, target = self._resolve(destination)
        if fs.exists(target):
            raise FileExistsError(destination)
        if not fs.exists(parent := target.getParent()):
            fs.mkdirs(parent)
        if not fs.rename(self._hadoop_path(source), target):
            raise OSError(f"could not move {source} to {destination}")

    def read_json(self, path: str) -> Any:
        """Read and parse a JSON marker file."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, content: Any) -> None:
        """Atomically create a JSON marker file. Raise ``FileExistsError`` if it exists."""
        self.write_bytes(path, json.dumps(content).encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Atomically create a small file. Raise ``FileExistsError`` if it exists."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        fs, hadoop_path = self._resolve(temp_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, path)

    def parquet_column_names(self, path: str) -> list[str]:
        """Read column names from a Parquet footer, even if Spark would reject them.

        For a directory, the first part file is used.
        """
        fs, hadoop_path = self._resolve(path)
        if fs.getFileStatus(hadoop_path).isDirectory():
            hadoop_path = self._hadoop_path(f"{path}/{next(self.data_files(path))}")
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        columns = (
            reader.readFooter(self._configuration, hadoop_path)
            .getFileMetaData()
            .getSchema()
            .getFields()
        )
        return [column.getName() for column in columns]

    def new_folder(self, parent: str, prefix: str = "") -> "OwnFolder":
        """Allocate a unique directory path under ``parent``."""
        return OwnFolder(self, parent, prefix)

    def _resolve(self, path: str) -> tuple[Any, Any]:
        hadoop_path = self._hadoop_path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path


class OwnFolder:
    """A randomly named directory owned by the current run. This library never deletes any other kind of path."""

    def __init__(self, storage: Storage, parent: str, prefix: str) -> None:
        self.path = f"{parent.rstrip('/')}/{prefix}{uuid.uuid4().hex}"
        self._file_system, self._target = storage._resolve(self.path)

    def remove(self) -> None:
        """Recursively delete the directory and its contents."""
        self._file_system.delete(self._target, True)
