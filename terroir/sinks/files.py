"""File operations on the session's Hadoop file system (local, HDFS, S3A, ...).

Spark writes data from the executors; these driver-side helpers only list, rename
and write small metadata files, so they work on any storage Spark can write to.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Thin access to ``org.apache.hadoop.fs`` for the path's scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(self._conf)

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def rename(self, src: str, dst: str) -> None:
        if not self._fs.rename(self._path(src), self._path(dst)):
            raise OSError(f"could not rename {src} to {dst}")

    def replace(self, src: str, dst: str) -> None:
        """Renames ``src`` onto ``dst``, replacing it in one step where the store allows."""
        fc = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._path(dst).toUri(), self._conf)
        opts = self._spark.sparkContext._gateway.new_array(self._jvm.org.apache.hadoop.fs.Options.Rename, 1)
        opts[0] = self._jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        fc.rename(self._path(src), self._path(dst), opts)

    def glob(self, pattern: str) -> list[str]:
        found = self._fs.globStatus(self._path(pattern))
        return [] if found is None else sorted(str(s.getPath()) for s in found)

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Writes a small UTF-8 file, failing if it exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode("utf-8")))
        finally:
            stream.close()

    def delete_own(self, path: str) -> None:
        """Deletes a file or folder that this process or its tasks created in the same run."""
        self._fs.delete(self._path(path), True)

    def qualify(self, path: str) -> str:
        return str(self._fs.makeQualified(self._path(path)))


@contextmanager
def staging_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """A new name next to ``path`` for unfinished files, which are deleted at the end, come what may."""
    staging = f"{path.rstrip('/')}.{uuid.uuid4().hex[:12]}._staging"
    try:
        yield staging
    finally:
        FileSystem(spark, path).delete_own(staging)
