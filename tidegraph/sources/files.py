"""File and folder utilities for any Hadoop-compatible file system."""

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    return glob_exists(spark, _escape_glob(path))


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, as Spark's readers and writers would resolve it."""
    fs, hadoop_path = _locate(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches the glob `pattern`."""
    return next(_glob(spark, pattern), None) is not None


def write_with_success_marker(
    df: DataFrame, path: str, partition_by: str | None = None
) -> None:
    """Write a new Parquet folder that `list_committed_folders` lists only once its `_SUCCESS` marker is written."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    writer.parquet(path, partitionBy=partition_by)


def list_committed_folders(spark: SparkSession, parent: str, pattern: str) -> list[str]:
    """Return the sorted paths of folders under `parent` that match the glob `pattern` and have a `_SUCCESS` marker."""
    markers = _glob(spark, f"{_escape_glob(parent)}/{pattern}/{SUCCESS_MARKER}")
    return sorted(marker.removesuffix(f"/{SUCCESS_MARKER}") for marker in markers)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _locate(spark, path)
    fs.create(hadoop_path).close()


def rename_folder(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, raising `OSError` if `target` already exists or the rename fails."""
    fs, source_path = _locate(spark, source)
    if path_exists(spark, target) or not fs.rename(
        source_path, _locate(spark, target)[1]
    ):
        raise OSError(f"{source} could not be renamed to {target}.")


def _locate(spark: SparkSession, path: str) -> tuple:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def _glob(spark: SparkSession, pattern: str) -> Iterator[str]:
    fs, hadoop_path = _locate(spark, pattern)
    return (status.getPath().toString() for status in fs.globStatus(hadoop_path) or ())
