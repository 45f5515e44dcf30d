"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from functools import cached_property

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat_ws, regexp_replace, unix_millis

# Writer options that produce only data files. Output is never read before its write completes, so
# the _SUCCESS marker isn't needed. On local disk, Hadoop would also add a checksum file per file.
DATA_FILES_ONLY_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark treats every input path as a glob pattern."""
    return re.sub(r"([{}\[\]*?\\])", r"\\\1", str(path))


def source_file() -> Column:
    """Return a ``file`` column identifying each row's source file. Rewritten files get a new ID."""
    modified_at = unix_millis("_metadata.file_modification_time")
    return concat_ws(
        " ", "_metadata.file_path", "_metadata.file_size", modified_at
    ).alias("file")


class Folder:
    """A directory path on the Hadoop file system selected by its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        """Return whether the path is an existing file rather than a directory."""
        return self.exists() and self._files.getFileStatus(self._path).isFile()

    def create(self) -> None:
        """Create the directory and its parents if they don't exist."""
        if not self.exists():
            self._files.mkdirs(self._path)

    def find(self, *patterns: str) -> list[list[str]]:
        """Glob with one pattern per level and return each match's relative path components."""
        glob = Folder(self.spark, "/".join([escape_glob(self.path), *patterns]))
        statuses = self._files.globStatus(glob._path)
        if not statuses:
            return []
        # Join the paths in the JVM, since fetching them individually costs several Py4J calls each.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        joined = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return [path.split("/")[-len(patterns) :] for path in joined.split("\0")]

    def relative(self, path: Column) -> Column:
        """Convert a column of absolute file paths to paths relative to this directory."""
        depth = self._files.makeQualified(self._path).depth()
        return regexp_replace(path, f"^[^/]*(//[^/]*)?(/+[^/]+){{{depth}}}/?", "")

    def rename(self, target: Folder) -> None:
        """Rename the directory to ``target``, which must not already exist."""
        # If the target is created concurrently, Hadoop moves the source inside it and reports success.
        nested = target / self._path.getName()
        if (
            target.exists()
            or not self._files.rename(self._path, target._path)
            or nested.exists()
        ):
            raise FileExistsError(
                f"could not publish {target.path}: is another run writing there?"
            )
