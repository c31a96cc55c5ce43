"""Paths on any Hadoop-compatible file system. Used for listings and small metadata files, never for table data."""

from __future__ import annotations

import re
import threading
import uuid
from functools import cache, cached_property

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{},]")
_RENAME_LOCK = threading.Lock()


def escape_wildcards(uri: str) -> str:
    """Escape glob characters in `uri`, since Spark's readers treat paths as glob patterns."""
    return _GLOB_CHARACTERS.sub(r"\\\g<0>", uri)


class SharedPath:
    """A file or directory addressed by Hadoop URI, with an interface similar to `pathlib.Path`."""

    def __init__(self, spark: SparkSession, uri: str, file_system=None):
        self.spark = spark
        self.uri = str(uri)
        self._fs = file_system or self._path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __repr__(self) -> str:
        return f"SharedPath({self.uri!r})"

    def __truediv__(self, name: str) -> SharedPath:
        return self._at(f"{self.uri.rstrip('/')}/{name}")

    def _at(self, uri: str) -> SharedPath:
        return SharedPath(self.spark, uri, self._fs)

    @cached_property
    def _path(self):
        return _hadoop_class(self.spark._jvm, "fs.Path")(self.uri)

    @property
    def literal(self) -> str:
        """The URI with glob characters escaped for Spark's readers."""
        return escape_wildcards(self.uri)

    def qualified(self) -> SharedPath:
        """Return the fully qualified path (absolute, with scheme), which resolves identically in every session."""
        return self._at(self._fs.makeQualified(self._path).toString())

    def fresh(self, prefix: str) -> SharedPath:
        """Return a unique child path named with the sanitized `prefix` and a random suffix."""
        sanitized_prefix = re.sub(r"[^A-Za-z0-9]+", "_", prefix).strip("_")
        return self / f"{sanitized_prefix}-{uuid.uuid4().hex[:16]}"

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def modified_micros(self) -> int:
        return self._fs.getFileStatus(self._path).getModificationTime() * 1000

    def set_modified_micros(self, micros: int) -> None:
        self._fs.setTimes(self._path, micros // 1000, -1)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def any_data_file(self) -> SharedPath | None:
        """Return any non-empty, non-hidden file at or under this path, or None if there is none."""
        for status in self._fs.listStatus(self._path):
            path = self._at(status.getPath().toString())
            if path.uri.rpartition("/")[2].startswith(("_", ".")):
                continue
            if status.isDirectory():
                if data_file := path.any_data_file():
                    return data_file
            elif status.getLen():
                return path
        return None

    def first_line(self, max_bytes: int = 2**31 - 1) -> str:
        """Read this file up to its first line feed. Returns an empty string if the line reaches `max_bytes`."""
        stream = self._fs.open(self._path)
        try:
            line = _hadoop_class(self.spark._jvm, "io.Text")()
            _hadoop_class(self.spark._jvm, "util.LineReader")(stream, b"\n").readLine(
                line, max_bytes, max_bytes
            )
            return line.toString() if line.getLength() < max_bytes else ""
        finally:
            stream.close()

    def create(self, content: str | bytes) -> bool:
        """Atomically create this file with `content`. Returns False and changes nothing if it already exists."""
        temp_path = self._at(f"{self.uri.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path._path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if temp_path.rename(self):
            return True
        self._fs.delete(temp_path._path, False)
        return False

    def rename(self, target: SharedPath) -> bool:
        """Rename this path to `target`. Returns False and changes nothing if `target` already exists."""
        # HDFS refuses to rename onto an existing file, but the local file system would overwrite it.
        with _RENAME_LOCK:
            if not target.exists() and self._fs.rename(self._path, target._path):
                return True
        if not target.exists():
            raise OSError(f"cannot rename {self.uri} to {target.uri}")
        return False


class OwnedFolder:
    """A new, uniquely named directory under `parent`. Only these are ever deleted, and only by their creator."""

    def __init__(self, parent: SharedPath, prefix: str):
        self.path = parent.fresh(prefix)

    def remove(self) -> None:
        self.path._fs.delete(self.path._path, True)

    def remove_at_exit(self) -> None:
        self.path._fs.mkdirs(self.path._path)
        self.path._fs.deleteOnExit(self.path._path)


@cache
def _hadoop_class(jvm, name: str):
    return getattr(jvm, f"org.apache.hadoop.{name}")
