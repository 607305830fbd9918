"""Utilities for markers and other small files on any file system accessible to the Spark session."""

import re

from pyspark.sql import SparkSession


def literal_path(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.isFile(hadoop_path)


def find(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """Return the sorted relative paths under ``directory`` that match a glob pattern."""
    fs, hadoop_path = _resolve(spark, f"{literal_path(directory)}/{pattern}")
    depth = pattern.count("/") + 1
    matches = [
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    ]
    return sorted("/".join(path.split("/")[-depth:]) for path in matches)


def split_uri(spark: SparkSession, path: str) -> tuple[str, str]:
    """Split ``path`` into its file system URI and its absolute path within that file system."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getUri().toString(), fs.makeQualified(hadoop_path).toUri().getPath()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a UTF-8 file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories that the caller created."""
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)
