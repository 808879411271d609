"""Basic file operations on any file system Spark is configured for."""

import re

from pyspark.sql import SparkSession


class FileSystem:
    """A wrapper around the Hadoop file system for `root`, with no delete or overwrite operations."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(root).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def glob(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths matching `pattern` under `directory`, or an empty list if it doesn't exist."""
        escaped_dir = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", directory)
        matches = self._files.globStatus(self._path(f"{escaped_dir}/{pattern}")) or ()
        return sorted(match.getPath().toString() for match in matches)

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        if self.exists(target):
            raise FileExistsError(target)
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def publish(self, path: str, content: bytes = b"") -> None:
        """Create a small file, failing if it already exists."""
        stream = self._files.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
