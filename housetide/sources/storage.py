"""File system operations not provided by Spark's readers and writers."""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import SparkSession


class StorageEntry(NamedTuple):
    """A file or directory, with its modification time in seconds since the epoch."""

    path: str
    name: str
    modified: float


class RunScopedPath(NamedTuple):
    """A path suffixed with a random ``token`` from this run. Only these paths can be deleted."""

    path: str
    token: str
    discard: Callable[[], bool]
    discard_on_exit: Callable[[], bool]


class Storage:
    """Wrapper around a location's Hadoop file system, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(location).getFileSystem(hadoop_conf)

    def qualified(self, path: str) -> str:
        """Return the path as a fully qualified URI."""
        return self._files.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def holds_data(self, path: str) -> bool:
        """Return whether the path is a file or a directory with an entry visible to Spark."""
        visible_glob = self._path(f"{path}/[^_.]*")
        return self._files.isFile(self._path(path)) or bool(
            self._files.globStatus(visible_glob)
        )

    def glob(self, pattern: str) -> list[StorageEntry]:
        """Return the entries matching a glob pattern, sorted by path."""
        entries = []
        for status in self._files.globStatus(self._path(pattern)) or ():
            path = status.getPath().toString()
            modified = status.getModificationTime() / 1000
            entries.append(StorageEntry(path, path.rpartition("/")[2], modified))
        return sorted(entries)

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str = "") -> None:
        stream = self._files.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        if not self._files.mkdirs(self._path(path)):
            raise OSError(f"could not create {path}")

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def new_path(self, prefix: str) -> RunScopedPath:
        """Return a unique path starting with ``prefix``."""
        token = uuid4().hex
        path = self._path(prefix + token)
        return RunScopedPath(
            prefix + token,
            token,
            discard=partial(self._files.delete, path, True),
            discard_on_exit=partial(self._files.deleteOnExit, path),
        )
