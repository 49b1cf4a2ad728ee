"""Directory listing and small-file I/O on any file system Spark is configured for."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder at any location Spark supports: a local path, ``hdfs://``, ``s3a://`` and so on."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        """Return whether the folder, or the named entry in it, exists."""
        return self._files.exists(self._at(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of entries matching a glob, or an empty list if the folder does not exist."""
        return sorted(
            status.getPath().getName()
            for status in self._files.globStatus(self._at(pattern)) or ()
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        self.publish_bytes(name, text.encode("utf-8"))

    def publish_bytes(self, name: str, content: bytes) -> None:
        """Write a new file atomically. An existing file is never overwritten."""
        temp_path = self._at(f"_draft-{uuid.uuid4().hex}")
        target_path = self._at(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def create_for_this_run(self) -> None:
        """Create the folder, which must not already exist, and mark it for deletion on application exit."""
        folder_path = self._at("")
        if self._files.exists(folder_path) or not self._files.mkdirs(folder_path):
            raise FileExistsError(self.path)
        self._files.deleteOnExit(folder_path)
