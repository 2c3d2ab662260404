"""File operations that Spark doesn't expose, for any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession


class Storage:
    """Wraps the Hadoop file system for ``location``. Intended for listings and small files."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._conf = spark._jsc.hadoopConfiguration()
        self._fs = self._path(location).getFileSystem(self._conf)
        uri = self._fs.getUri()
        if uri.getScheme() == "file":
            # Avoid checksum sidecar files, which would make manually edited files unreadable.
            self._fs = getattr(self._jvm, "org.apache.hadoop.fs.RawLocalFileSystem")()
            self._fs.initialize(uri, self._conf)

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether the path is an existing directory."""
        return (
            self.exists(path) and self._fs.getFileStatus(self._path(path)).isDirectory()
        )

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the directory is missing."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, content: str | bytes) -> None:
        """Create a file atomically. An existing file is never overwritten."""
        temp_path = self._path(f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def copy_in(self, source: str, destination: str) -> None:
        """Copy the ``source`` file, which may be on another file system, to ``destination``."""
        if self.is_folder(destination):
            raise IsADirectoryError(destination)
        source_path = self._path(source)
        getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").copy(
            source_path.getFileSystem(self._conf),
            source_path,
            self._fs,
            self._path(destination),
            False,
            self._conf,
        )
