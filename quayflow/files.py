"""Basic file operations for any file system that Spark supports."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop FileSystem for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def is_local(self) -> bool:
        return self._system.getScheme() == "file"

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        ]

    def usage(self, path: str) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes for a path."""
        summary = self._system.getContentSummary(self._path(path))
        return summary.getFileCount(), summary.getLength()

    def rename(self, source: str, target: str) -> None:
        """Rename `source` to `target`, which must not already exist."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot rename {source} to {target}")

    def remove(self, path: str) -> None:
        self._system.delete(self._path(path), True)

    def read_json(self, path: str) -> Any:
        stream = self._system.open(self._path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, path: str, value: Any) -> None:
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(json.dumps(value).encode())
        finally:
            stream.close()

    def remember(self, path: str, compute_value: Callable[[], Any]) -> Any:
        """Return the value stored at `path`, computing and persisting it on first use so restarts reuse it."""
        if self.exists(path):
            return self.read_json(path)
        value = compute_value()
        temp_path = f"{path}.{uuid.uuid4().hex}"
        self.write_json(temp_path, value)
        self.rename(temp_path, path)
        return value
