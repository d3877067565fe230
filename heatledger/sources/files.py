"""File utilities for any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass
class TentativeWrite:
    """A new output directory and a flag indicating whether to retain its contents."""

    path: str
    keep: bool = False


class HadoopFileSystem:
    """A Hadoop FileSystem wrapper that resolves paths relative to ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = root
        self._system = self._new_path(root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _path(self, path: str):
        return self._new_path(f"{self._root}/{path}")

    def absolute(self, path: str) -> str:
        """Return the fully qualified URI of a path, independent of the working directory."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def matches(self, pattern: str) -> list[str]:
        """Return the fully qualified URIs of paths matching a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or ()
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the file name of the last glob match in sort order, or ``None`` if nothing matches."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, src_path: str, dst_path: str) -> None:
        """Rename a path, raising ``FileExistsError`` if the destination exists."""
        if self.exists(dst_path) or not self._system.rename(
            self._path(src_path), self._path(dst_path)
        ):
            error_class = FileExistsError if self.exists(dst_path) else OSError
            raise error_class(f"cannot create {self._root}/{dst_path}")

    @contextmanager
    def trial_folder(self, parent: str) -> Iterator[TentativeWrite]:
        """Yield a unique output directory that is deleted on exit unless the caller sets ``keep``."""
        path = f"{parent}/{uuid.uuid4().hex}"
        tentative_write = TentativeWrite(self.absolute(path))
        try:
            yield tentative_write
        finally:
            if not tentative_write.keep:
                self._system.delete(self._path(path), True)

    def publish_text(self, path: str, text: str) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)
