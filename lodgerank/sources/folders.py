"""Folder operations for any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path accessed through the Hadoop FileSystem API, which Spark also uses for its own reads."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def fresh(self, prefix: str) -> Folder:
        """Return a subfolder path with a random suffix to avoid collisions between runs."""
        return self / f"{prefix}-{uuid.uuid4().hex[:16]}"

    def hadoop(self) -> tuple[Any, Any]:
        """Return the Hadoop ``FileSystem`` and ``Path`` for this folder."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def holds(self, name: str) -> bool:
        """Return whether a file or subfolder with the given name exists."""
        file_system, path = (self / name).hadoop()
        return file_system.exists(path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        file_system, path = self.hadoop()
        return file_system.getFileStatus(path).isFile()

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with ``prefix``, or an empty list if the folder is missing."""
        file_system, path = self.hadoop()
        if not file_system.exists(path):
            return []
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return sorted(name for name in names if name.startswith(prefix))

    def signature(self) -> dict[str, int]:
        """Return the size and modification time, used to detect whether a file or folder has been replaced."""
        file_system, path = self.hadoop()
        modified_at = file_system.getFileStatus(path).getModificationTime()
        return {
            "bytes": file_system.getContentSummary(path).getLength(),
            "modified": modified_at,
        }

    def write_json(self, name: str, content: Any) -> None:
        """Write a small JSON file atomically by renaming a temporary file."""
        file_system, temp_path = self.fresh("_draft").hadoop()
        stream = file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        if not file_system.rename(temp_path, (self / name).hadoop()[1]):
            raise OSError(f"could not create {name} in {self.path}")

    def read_json(self, name: str) -> Any:
        """Read a JSON file written by ``write_json``."""
        file_system, path = (self / name).hadoop()
        stream = file_system.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()
