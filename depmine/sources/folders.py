"""List folders and read or write small files on any Hadoop-compatible file system. No operation deletes data."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A Hadoop FileSystem wrapper for a folder that may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._to_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder exists."""
        return self._files.exists(self._at(name))

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._at(subfolder))
        )

    def make(self, name: str) -> None:
        """Create a subfolder."""
        self._files.mkdirs(self._at(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder. The target must not already exist."""
        target = self._at(new_name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._at(name), target):
            raise OSError(f"could not create {self.path}/{new_name}")

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._at(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_name, name)

    def _at(self, name: str) -> object:
        return self._to_path(f"{self.path}/{name}")
