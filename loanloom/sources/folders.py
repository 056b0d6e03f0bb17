"""Hadoop file system operations that Spark's readers and writers do not provide."""

import re
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a glob pattern matches any file or folder."""
    fs, hadoop_path = _locate(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def uri_to_literal_path(uri: str) -> str:
    """Decode a file URI from a scan and escape glob characters so it matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, as Spark's readers and writers would resolve it."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, including files, from one listing."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Fetch all paths from the JVM as one string, since a Py4J call per path would be slow.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined_paths = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in joined_paths.split("\0") if path)


def list_subfolders_with_marker(
    spark: SparkSession, folder: str, marker: str
) -> list[str]:
    """Return the names of direct subfolders that contain the given marker file."""
    return [
        name
        for name in list_subfolders(spark, folder)
        if exists(spark, f"{folder}/{name}/{marker}")
    ]


def write_note(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically by renaming a temporary file."""
    fs, temp_path = _locate(spark, f"{path}.draft")
    stream = fs.create(temp_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not fs.rename(temp_path, _locate(spark, path)[1]):
        raise OSError(f"could not write {path}")


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a text file written by `write_note`."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class ManagedFolders:
    """Tracks the folders it creates and only ever deletes those."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: set[str] = set()

    def make(self, path: str) -> str:
        """Create and track the folder if it does not exist. Existing folders are not tracked."""
        fs, hadoop_path = _locate(self._spark, path)
        if not fs.exists(hadoop_path):
            fs.mkdirs(hadoop_path)
            self._made.add(path)
        return path

    def remove(self, path: str) -> None:
        """Remove the folder if `make` created it."""
        if path in self._made:
            fs, hadoop_path = _locate(self._spark, path)
            fs.delete(hadoop_path, True)
            self._made.discard(path)
