"""Utilities for small files and folders on any file system accessible to the Spark session."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator

from pyspark.sql import SparkSession

_CHUNK_BYTES = 2**22


class Folder:
    """A folder on a Hadoop-compatible file system: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(self.path)
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._system.exists(self._root)

    def is_file(self) -> bool:
        """Return whether the path exists and is a file."""
        return self.exists() and self._system.getFileStatus(self._root).isFile()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._system.getContentSummary(self._root).getLength()

    def stamp(self) -> tuple[int, int, int]:
        """Return the path's total bytes, file count and modification time, for change detection."""
        summary = self._system.getContentSummary(self._root)
        return (
            summary.getLength(),
            summary.getFileCount(),
            self._system.getFileStatus(self._root).getModificationTime(),
        )

    def names(self, pattern: str) -> list[str]:
        """Return the sorted entry names matching a regex, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        # Fetch the listing as a single string to avoid thousands of JVM calls on a large folder.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._system.listStatus(self._root)
        )
        listing = getattr(self._jvm, "org.apache.commons.lang3.ArrayUtils").toString(
            paths
        )
        return sorted(re.findall(rf"/({pattern})[,}}]", listing))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        return b"".join(self.read_chunks(name)).decode()

    def read_chunks(self, name: str) -> Iterator[bytes]:
        """Stream a file of any size in byte chunks of bounded size."""
        stream = self._system.open(self._to_path(self._root, name))
        try:
            while chunk := bytes(stream.readNBytes(_CHUNK_BYTES)):
                yield chunk
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a UTF-8 text file using `create_file`."""
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes | Iterable[bytes]) -> None:
        """Atomically create a file from bytes or byte chunks. Raise `FileExistsError` rather than overwrite."""
        temp_path = self._to_path(self._root, f"_draft-{uuid.uuid4().hex}")
        target_path = self._to_path(self._root, name)
        stream = self._system.create(temp_path, False)
        try:
            for chunk in [content] if isinstance(content, bytes) else content:
                stream.write(chunk)
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} exists already")
        self._made.add(name)

    def make_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subfolder and return its name."""
        name = f"{prefix}-{uuid.uuid4().hex[:16]}"
        self._system.mkdirs(self._to_path(self._root, name))
        self._made.add(name)
        return name

    def remove_made(self, name: str) -> None:
        """Delete a file or subfolder created by this instance. Raise `PermissionError` for anything else."""
        if name not in self._made:
            raise PermissionError(f"{self.path}/{name} was not made by this run")
        self._system.delete(self._to_path(self._root, name), True)
        self._made.remove(name)

    def make_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted on application exit, and return its path."""
        name = self.make_subfolder(prefix)
        self._system.deleteOnExit(self._to_path(self._root, name))
        return f"{self.path}/{name}"
