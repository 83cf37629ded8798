"""Path operations built on the Hadoop FileSystem API, so they work on any storage Spark can read."""

import os
import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def is_hidden(path: str) -> bool:
    """Return True if the base name starts with ``_`` or ``.``, which Spark readers skip."""
    return path.rsplit("/", 1)[-1].startswith(("_", "."))


class FileSystem:
    """Wraps a session's Hadoop file systems, selecting one for each path by its URI scheme."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._path = self._java_class("org.apache.hadoop.fs.Path")
        self._conf = spark._jsc.hadoopConfiguration()

    def _java_class(self, name: str):
        return getattr(self._jvm, name)

    def _locate(self, path: str):
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._conf), hadoop_path

    def _paths_of(self, statuses) -> list[str]:
        """Return the paths of a FileStatus array, fetched in bulk to avoid a JVM round trip per entry."""
        if not statuses:
            return []
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            self._java_class("scala.collection.mutable.ArraySeq")
            .make(paths)
            .mkString("\0")
            .split("\0")
        )

    def exists(self, path: str) -> bool:
        """Return True if a file or directory exists at the path."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def names_in(self, directory: str) -> list[str]:
        """Return a directory's sorted entry names. A missing path gives an empty list, and a file its own name."""
        fs, hadoop_path = self._locate(directory)
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            path.rsplit("/", 1)[-1]
            for path in self._paths_of(fs.listStatus(hadoop_path))
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the fully qualified paths that match a path or glob pattern."""
        fs, hadoop_path = self._locate(pattern)
        return self._paths_of(fs.globStatus(hadoop_path))

    def name_matches(self, pattern: str, name: str) -> bool:
        """Return True if a single glob segment matches a single path segment."""
        if pattern == name:
            return True
        is_pattern = escape_glob(pattern) != pattern and pattern.count(
            "{"
        ) == pattern.count("}")
        return is_pattern and self._java_class("org.apache.hadoop.fs.GlobPattern")(
            pattern
        ).matches(name)

    def segments(self, path: str) -> list[str]:
        """Split a path into its file system URI followed by its segments, resolving local symlinks."""
        fs, hadoop_path = self._locate(path)
        uri = fs.makeQualified(hadoop_path).toUri()
        scheme = uri.getScheme()
        absolute_path = uri.getPath()
        if scheme == "file":
            absolute_path = os.path.realpath(absolute_path)
        host = re.sub(r":\d+$", "", uri.getAuthority() or "").lower()
        return [f"{scheme}://{host}", *filter(None, absolute_path.split("/"))]

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self._locate(path)
        fs.mkdirs(hadoop_path)

    def create_marker(self, path: str) -> None:
        """Create an empty marker file, failing if it already exists."""
        fs, hadoop_path = self._locate(path)
        fs.create(hadoop_path, False).close()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        fs, hadoop_path = self._locate(source)
        if self.exists(target) or not fs.rename(hadoop_path, self._path(target)):
            raise OSError(f"cannot move {source} to {target}")

    def make_temporary_folder(self, path: str) -> None:
        """Create a new directory that is deleted when the application's JVM exits."""
        fs, hadoop_path = self._locate(path)
        if fs.exists(hadoop_path):
            raise FileExistsError(path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
