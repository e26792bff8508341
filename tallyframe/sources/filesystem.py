"""File system operations that Spark's readers and writers don't provide.

These use the Hadoop FileSystem API, so they work on any storage Spark can read.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Small-file I/O and directory listings on any storage configured for the session."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()
        self._path_class = self._jvm.org.apache.hadoop.fs.Path

    def is_file(self, path: str) -> bool:
        """Return whether the path is an existing file rather than a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.isFile(hadoop_path)

    def address(self, path: str) -> str:
        """Return the URI authority, if any, followed by the URL-encoded absolute path."""
        fs, hadoop_path = self._locate(path)
        uri = fs.makeQualified(hadoop_path).toUri()
        return (uri.getRawAuthority() or "") + uri.getRawPath()

    def names_in(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it doesn't exist."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))

    def create(self, path: str, content: str | bytes = "") -> None:
        """Create a small file, failing if it already exists."""
        fs, hadoop_path = self._locate(path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or directory, failing if the destination exists."""
        fs, hadoop_path = self._locate(path)
        target = self._path_class(new_path)
        fs.mkdirs(target.getParent())
        if fs.exists(target) or not fs.rename(hadoop_path, target):
            raise OSError(f"could not rename {path} to {new_path}")

    @contextmanager
    def temporary_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a uniquely named directory under ``parent`` and delete it on exit."""
        path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)
        try:
            yield path
        finally:
            fs.delete(hadoop_path, True)

    def read(self, path: str) -> str:
        """Return the contents of a small text file."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _locate(self, path: str):
        hadoop_path = self._path_class(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path
