"""File utilities for any Hadoop-compatible file system (HDFS, object store, local)."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def join_path(root: str, *segments: str) -> str:
    """Append path segments to a path or URI."""
    return "/".join([str(root).rstrip("/"), *segments])


def escape_glob(path: str) -> str:
    """Escape Hadoop glob metacharacters in a path."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Files:
    """Hadoop FileSystem wrapper that uses the session's configuration. For metadata only, never table data."""

    def __init__(self, spark: SparkSession) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._path(str(path))
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, as Spark reports it in ``_metadata.file_path``."""
        fs, hadoop_path = self._locate(path)
        return self._path(fs.makeQualified(hadoop_path).toString()).toUri().toString()

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def _matches(self, root: str, pattern: str):
        fs, hadoop_path = self._locate(join_path(escape_glob(str(root)), pattern))
        return fs.globStatus(hadoop_path) or ()

    def glob(self, root: str, pattern: str) -> list[str]:
        """Return the paths under ``root`` that match the glob pattern."""
        return [status.getPath().toString() for status in self._matches(root, pattern)]

    def entries(self, root: str, pattern: str) -> list[tuple[str, int | None]]:
        """Return ``(relative_path, size)`` for each glob match under ``root``. The size is None for directories."""
        depth = pattern.count("/") + 1
        return [
            (
                "/".join(status.getPath().toString().split("/")[-depth:]),
                status.getLen() if status.isFile() else None,
            )
            for status in self._matches(root, pattern)
        ]

    def has_match(self, root: str, pattern: str) -> bool:
        return len(self._matches(root, pattern)) > 0

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, text: str = "") -> None:
        """Write a new file, failing if it already exists."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def publish(self, path: str, text: str) -> None:
        """Write a new file atomically by renaming a hidden temporary file, so readers never see a partial write."""
        parent_dir, _, file_name = str(path).rpartition("/")
        self.create(temp_path := join_path(parent_dir, f".{file_name}"), text)
        fs, hadoop_path = self._locate(path)
        if not fs.rename(self._path(temp_path), hadoop_path):
            raise OSError(f"could not publish {path}")

    def remove(self, path: str) -> None:
        """Recursively delete a directory. Only use on uniquely named directories the caller created in this run."""
        fs, hadoop_path = self._locate(path)
        fs.delete(hadoop_path, True)
