"""Helpers for small files and directories on any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(location).getFileSystem(hadoop_conf)

    def list_names(self, folder: str) -> list[str]:
        """Return a directory's sorted entry names, excluding the hidden ones that Spark ignores."""
        if not self.exists(folder):
            return []
        names = [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        ]
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def set_modified(self, path: str, epoch_millis: int) -> None:
        self._system.setTimes(self._path(path), epoch_millis, -1)

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        target_path = self._path(path)
        temp_path = self._path(target_path.getParent(), f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(path)

    def create_temporary_folder(self, parent: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        temp_dir = f"{parent.rstrip('/')}/watchpost-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(temp_dir))
        self._system.deleteOnExit(self._path(temp_dir))
        return temp_dir

    @contextmanager
    def folder_for_block(self, parent: str) -> Iterator[str]:
        """Yield a uniquely named directory that is deleted when the context exits."""
        temp_dir = f"{parent}/step-{uuid.uuid4().hex}"
        self._system.mkdirs(self._path(temp_dir))
        try:
            yield temp_dir
        finally:
            self._system.delete(self._path(temp_dir), True)
