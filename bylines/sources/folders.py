"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not expose."""

import re

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and no trailing slash."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString().rstrip("/")


def uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, with special characters percent-encoded."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def create_marker_file(spark: SparkSession, path: str) -> None:
    """Create an empty file if it does not already exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)


def entries(spark: SparkSession, directory: str) -> list[str]:
    """List the names of a directory's immediate children, or return an empty list if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def list_paths_with_prefix(spark: SparkSession, prefix: str) -> list[str]:
    """List the paths that start with ``prefix``, non-recursively."""
    file_system, pattern = resolve_hadoop_path(
        spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", prefix) + "*"
    )
    return [
        status.getPath().toString() for status in file_system.globStatus(pattern) or []
    ]


def partitions(spark: SparkSession, table_path: str, column: str) -> list[str]:
    """List a table's partition values from its ``column=value`` directory names."""
    return [
        name.removeprefix(f"{column}=")
        for name in entries(spark, table_path)
        if name.startswith(f"{column}=")
    ]
