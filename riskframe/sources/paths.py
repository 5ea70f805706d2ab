"""Path utilities built on the Hadoop FileSystem API, so they work on any storage that Spark supports."""

import re
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

COMMIT_MARKER = "_COMMITTED"
# Spark's _SUCCESS marker also indicates a completed write, but a cluster may be configured not to write it.
_MARKERS = (COMMIT_MARKER, "_SUCCESS")


def hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path or URI."""
    java_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return java_path.getFileSystem(spark._jsc.hadoopConfiguration()), java_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, java_path = hadoop_path(spark, path)
    return file_system.exists(java_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, java_path = hadoop_path(spark, path)
    return file_system.getContentSummary(java_path).getLength()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a single small file."""
    file_system, java_path = hadoop_path(spark, path)
    stream = file_system.create(java_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    file_system, java_pattern = hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in file_system.globStatus(java_pattern) or []
    ]


def literal_path(file_uri: str) -> str:
    """Decode a file URI reported by Spark and escape glob characters so readers match only that file."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(file_uri).replace(":///", ":/", 1))


def mark_committed(spark: SparkSession, directory: str) -> None:
    """Write a commit marker to the directory and verify that the commit is visible to readers."""
    write_bytes(spark, f"{directory}/{COMMIT_MARKER}", b"")
    if not is_committed(spark, directory):
        raise OSError(f"{directory} was written, but its storage does not show it")


def is_committed(spark: SparkSession, directory: str) -> bool:
    """Check for a commit marker. Markers are written last, so a missing one indicates an incomplete write."""
    return any(exists(spark, f"{directory}/{marker}") for marker in _MARKERS)


def list_committed_partitions(
    spark: SparkSession, directory: str, column: str
) -> set[str]:
    """Return the partition values for which ``directory/column=value`` has a commit marker."""
    marker_paths = glob_paths(spark, f"{directory}/{column}=*/{{{','.join(_MARKERS)}}}")
    return {path.split("/")[-2].removeprefix(f"{column}=") for path in marker_paths}
