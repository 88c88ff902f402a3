"""Filesystem operations that Spark's readers and writers do not provide.

These use the Hadoop FileSystem API, so they work with any storage backend configured on the cluster.
"""

import re
from contextlib import closing

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def escape_glob(path: str) -> str:
    """Escape glob characters so that readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_names(spark: SparkSession, directory: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names matching a glob pattern, or an empty list if the directory does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, f"{escape_glob(directory)}/{pattern}")
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.globStatus(hadoop_path)
    )
    if not paths:
        return []
    # Fetch the listing as one "{a,b}" string; a Py4J call per entry is slow for large directories.
    listing = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    return sorted(f",{listing[1:-1]}".split(f",{paths[0].getParent().toString()}/")[1:])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as it appears in listings."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def starts_with(spark: SparkSession, path: str, signature: bytes) -> bool:
    """Return whether a file starts with the given bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as file:
        return file.readNBytes(len(signature)) == signature


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file; fail if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


class TemporaryFolder:
    """A directory created on construction and deleted by :meth:`remove` or on application exit."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._store, self._location = _get_fs_and_path(spark, path)
        if self._store.exists(self._location):
            raise FileExistsError(path)
        self._store.mkdirs(self._location)
        self._store.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._store.delete(self._location, True)
        self._store.cancelDeleteOnExit(self._location)
