"""Utilities for small files on any file system available to the Spark session."""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


class StoragePath:
    """A file or directory on a Hadoop-compatible file system (local, HDFS or an object store)."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._text = str(path)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._text}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of the file, directory tree or glob matches."""
        if self.exists():
            return self._fs.getContentSummary(self._path).getLength()
        matches = self._fs.globStatus(self._path) or []
        return sum(
            self._fs.getContentSummary(match.getPath()).getLength() for match in matches
        )

    def names(self) -> list[str]:
        """Return sorted entry names, excluding hidden files and markers such as ``_SUCCESS``."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: StoragePath) -> None:
        """Move with a single rename so that readers of the target never see partial content."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(target._text)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._fs.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create the file atomically via a temporary file; fail if it already exists."""
        parent, _, name = self.uri.rpartition("/")
        temp_file = StoragePath(self._spark, f"{parent}/.{name}.{uuid.uuid4().hex}")
        temp_file.write_text(text)
        temp_file.move_to(self)


class TempDirectory(StoragePath):
    """A uniquely named directory that is owned by this process and therefore safe to delete."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/{uuid.uuid4().hex}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self.make_folder()
        self._fs.deleteOnExit(self._path)


def get_arrow_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a ``StoragePath.uri`` to an Arrow file system and path, for use on executors."""
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe=":/@"))
