"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A path on shared storage. Names and glob patterns are resolved relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._hadoop_path(path)
        self._storage = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, name: str = ".") -> bool:
        """Return whether a file or directory exists. Defaults to the folder itself."""
        return self._storage.exists(self._entry(name))

    def is_file(self) -> bool:
        """Return whether the path is a regular file."""
        return self._storage.isFile(self._root)

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._storage.makeQualified(self._root).toString()

    def depth(self) -> int:
        """Return the number of segments in the absolute path."""
        return self._storage.makeQualified(self._root).depth()

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        return self._storage.getContentSummary(self._root).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the base name of every glob match, sorted by path."""
        return [match.getPath().getName() for match in self._matches(pattern)]

    def last_names(self, pattern: str, count: int) -> list[str]:
        """Return the last `count` items of `names(pattern)`, fetching only those from the JVM."""
        matches = self._matches(pattern)
        return [matches[i].getPath().getName() for i in range(len(matches))[-count:]]

    def last_name(self, pattern: str) -> str | None:
        """Return the last item of `names(pattern)`, or None if nothing matches."""
        return next(iter(self.last_names(pattern, 1)), None)

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._storage.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_folder(self, name: str) -> None:
        """Create a folder if it does not already exist."""
        self._storage.mkdirs(self._entry(name))

    def create_text(self, name: str, content: str) -> None:
        """Create a small text file atomically by writing and renaming a temporary file."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._storage.create(self._entry(temp_name), False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory. Raise `FileExistsError` if the target already exists."""
        target = self._entry(new_name)
        if self._storage.exists(target):
            raise FileExistsError(target.toString())
        self._storage.mkdirs(target.getParent())
        if not self._storage.rename(self._entry(name), target):
            raise OSError(f"Could not move {name} to {target.toString()}")

    def _entry(self, name: str):
        return self._hadoop_path(self._root, name)

    def _matches(self, pattern: str):
        return self._storage.globStatus(self._entry(pattern)) or []
