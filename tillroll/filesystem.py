"""File operations that the DataFrame API does not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import SparkSession


class HadoopPath:
    """A path that is resolved the way Spark's readers and writers resolve it."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        raw_path = _hadoop_class(spark, "Path")(path)
        self._fs = raw_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(raw_path)

    def __str__(self) -> str:
        return self._path.toString()

    def arrow_uri(self) -> str:
        """Return a PyArrow-compatible URI, resolved through any mount table. The path must exist."""
        return (
            self._fs.resolvePath(self._path)
            .toUri()
            .toASCIIString()
            .replace("s3a://", "s3://", 1)
        )

    def is_mounted(self) -> bool:
        """Return whether the path is on an OS-mounted file system, such as a local disk or a network share."""
        return self._path.toUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def modified_millis(self) -> int:
        return self._fs.getFileStatus(self._path).getModificationTime()

    def set_modified_millis(self, millis: int) -> None:
        self._fs.setTimes(self._path, millis, -1)

    def size_bytes(self) -> int:
        """Return the size of the file, or the total size of the folder's contents."""
        return self._fs.getContentSummary(self._path).getLength()

    def child_names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder is missing. Intended for small folders."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def count_children(self, glob: str, other_glob: str) -> int:
        """Count the entries that match both globs. The listing stays in the JVM, so this suits large folders."""
        glob_filter = _hadoop_class(self._spark, "GlobFilter")
        return len(
            self._fs.listStatus(self._path, glob_filter(glob, glob_filter(other_glob)))
        )

    def matching_names(self, glob: str) -> list[str]:
        """Return the base names of the matching paths under this folder. Intended for a small number of matches."""
        return [path.getName() for path in self._matching(glob)]

    def move_matching(
        self, glob: str, target: HadoopPath, path_mapper: Callable[[str], str] = str
    ) -> None:
        """Move matching files under ``target``, preserving relative paths unless ``path_mapper`` rewrites them."""
        for path in map(str, self._matching(glob)):
            relative_path = "/".join(path.split("/")[-glob.count("/") - 1 :])
            HadoopPath(self._spark, path).move_to(
                HadoopPath(self._spark, f"{target}/{path_mapper(relative_path)}")
            )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def make_temporary_folder(self) -> None:
        """Create a folder that is deleted when the application exits. It must not already exist."""
        if self.exists():
            raise FileExistsError(str(self))
        self.make_folder()
        self._fs.deleteOnExit(self._path)

    def touch(self) -> None:
        """Create an empty file and any missing parent folders."""
        self._fs.createNewFile(self._path)

    def move_to(self, target: HadoopPath) -> None:
        """Rename the file or folder, creating the target's parent folders if needed."""
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Cannot move {self} to {target}")

    def _matching(self, glob: str) -> list:
        escaped_path = re.sub(r"[][{}*?\\]", r"\\\g<0>", str(self))
        statuses = self._fs.globStatus(
            _hadoop_class(self._spark, "Path")(f"{escaped_path}/{glob}")
        )
        return [status.getPath() for status in statuses or ()]


def glob_to_regex(spark: SparkSession, glob: str) -> str:
    """Convert a glob to a regex that matches exactly the same names as Spark's readers do."""
    return rf"(?s)^(?:{_hadoop_class(spark, 'GlobPattern').compile(glob).pattern()})\z"


def _hadoop_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{class_name}")
