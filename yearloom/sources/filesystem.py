"""Access small metadata files on any file system configured in Spark (local, HDFS, object store)."""

from __future__ import annotations

import re
from urllib.parse import quote

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Never deletes or overwrites files."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._fs.makeQualified(hadoop_path)
        self.path: str = self._root.toString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self._fs.mkdirs(self._root)

    def arrow_uri(self) -> str:
        """Return this existing folder's URI for Arrow, which cannot resolve Hadoop mounts itself."""
        resolved_uri = self._fs.resolvePath(self._root).toString()
        return quote(re.sub(r"\As3[an]:", "s3:", resolved_uri), safe="/:@")

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        if not self._fs.exists(self._root):
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._root)
        ]

    def has(self, name: str) -> bool:
        """Return whether a file or folder exists at the given relative path."""
        return self._fs.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files at the given relative path."""
        return self._fs.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._child(name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.pending"
        self.create_text(temp_name, text)
        if not self._fs.rename(self._child(temp_name), self._child(name)):
            raise OSError(f"could not publish {self.path}/{name}")

    def _child(self, name: str):
        return self._path_class(self._root, name)
