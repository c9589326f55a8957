"""Lightweight metadata operations on any file system accessible to the Spark session."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class HadoopPath:
    """A file or folder, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.getFileStatus(self._path).isFile()

    def modified_at(self) -> int:
        """Return the modification time in epoch milliseconds, or 0 if it is not tracked."""
        return self._fs.getFileStatus(self._path).getModificationTime()

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(json.dumps(value, indent=1).encode())
        finally:
            stream.close()

    def publish_json(self, value: Any) -> None:
        """Create this file atomically, so readers never see a partial write."""
        temp_file = HadoopPath(self._spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        temp_file.write_json(value)
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise FileExistsError(f"another writer has already published {self.path}")

    def create_temporary_folder(self) -> None:
        """Create this folder, which must not exist, and mark it for deletion on application exit."""
        if self.exists() or not self._fs.mkdirs(self._path):
            raise FileExistsError(f"cannot create the new folder {self.path}")
        self._fs.deleteOnExit(self._path)

    def remove_temporary_folder(self) -> None:
        """Delete this folder now if ``create_temporary_folder`` created it in this application."""
        if self._fs.cancelDeleteOnExit(self._path):
            self._fs.delete(self._path, True)

    def move_to(self, target: HadoopPath) -> None:
        """Rename this folder to ``target``, which must not exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot move {self.path} to {target.path}")
