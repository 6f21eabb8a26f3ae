"""Path utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of the files and folders that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return sum(
        fs.getContentSummary(status.getPath()).getLength()
        for status in fs.globStatus(hadoop_path) or []
    )


def require_paths(spark: SparkSession, *paths: str) -> None:
    """Check that all paths exist, raising a ``FileNotFoundError`` that lists every missing one."""
    missing_paths = [path for path in paths if not exists(spark, path)]
    if missing_paths:
        raise FileNotFoundError(f"Missing input: {', '.join(missing_paths)}")


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Create the ``_SUCCESS`` marker after a write to ``folder``, since committers can be configured to skip it."""
    fs, marker_path = _get_filesystem_and_path(spark, f"{folder}/_SUCCESS")
    fs.createNewFile(marker_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a committed write."""
    return exists(spark, f"{folder}/_SUCCESS")


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def list_committed_folders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the subfolders of ``folder`` that contain a committed Spark write."""
    return [
        marker_path.split("/")[-2]
        for marker_path in glob_paths(spark, f"{folder}/*/_SUCCESS")
    ]


class TemporaryFolder:
    """A uniquely named folder under ``parent``, deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/peerlift-{uuid.uuid4().hex}"
        self._system, self._location = _get_filesystem_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
