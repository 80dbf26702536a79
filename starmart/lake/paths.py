"""Path operations for any file system accessible to the cluster."""

from __future__ import annotations

import copy
import os
import re

from pyspark.sql import SparkSession

_AUTHORITY = re.compile(r"^[^:/]+:(//[^/]*)?")


class StoragePath:
    """A file or folder, accessed through Hadoop so that HDFS and object stores work alike."""

    def __init__(self, spark: SparkSession, path: Location):
        self._gateway = spark.sparkContext._gateway
        path_class = self._java("org.apache.hadoop.fs.Path")
        hadoop_path = path_class(str(path))
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = path_class(self._files.makeQualified(hadoop_path).toString())

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> StoragePath:
        return self._at(self._path.suffix(f"/{name}"))

    @property
    def name(self) -> str:
        return self._path.getName()

    @property
    def parent(self) -> StoragePath:
        return self._at(self._path.getParent())

    @property
    def uri(self) -> str:
        """The percent-encoded URI, matching the path format in Spark's file metadata."""
        return self._path.toUri().toString()

    def overlaps(self, other: StoragePath) -> bool:
        """Check whether the paths are equal or one contains the other."""
        shorter, longer = sorted((f"{self}/", f"{other}/"), key=len)
        return longer.startswith(shorter)

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._path).isFile()

    def child_names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return self._names_of(self._files.listStatus(self._path))

    def file_names(self) -> list[str]:
        """Recursively list files as sorted relative paths, including hidden and empty files."""
        remote_iterators = self._java(
            "org.apache.hadoop.util.functional.RemoteIterators"
        )
        listing = remote_iterators.toList(
            self._files.listFiles(self._path, True)
        ).toArray()
        statuses = self._gateway.new_array(
            self._java("org.apache.hadoop.fs.FileStatus"), len(listing)
        )
        self._java("java.lang.System").arraycopy(listing, 0, statuses, 0, len(listing))
        return self._names_of(statuses)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty marker file if it does not exist."""
        self._files.createNewFile(self._path)

    def move_to(self, target: StoragePath) -> None:
        """Rename this path to `target`, which must not exist."""
        target.parent.make_folder()
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Cannot move {self} to {target}")

    def _names_of(self, statuses) -> list[str]:
        """Return sorted relative paths, fetched as one string to avoid a Py4J call per entry."""
        hadoop_paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined = (
            self._java("scala.collection.mutable.ArraySeq")
            .make(hadoop_paths)
            .mkString("\0")
        )
        depth = self._path.depth()
        paths = joined.split("\0") if joined else []
        return sorted(
            _AUTHORITY.sub("", path).split("/", depth + 1)[-1] for path in paths
        )

    def _java(self, class_name: str):
        return getattr(self._gateway.jvm, class_name)

    def _at(self, hadoop_path) -> StoragePath:
        clone = copy.copy(self)
        clone._path = hadoop_path
        return clone


Location = str | os.PathLike | StoragePath
