"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import SparkSession

_GLOB_CHARACTERS = "\\*?[]{}"


def _get_hadoop_conf(spark: SparkSession):
    return spark._jsc.hadoopConfiguration()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(_get_hadoop_conf(spark)), hadoop_path


def parent(path: str) -> str:
    """Return the parent directory of a file, directory or glob pattern."""
    return posixpath.dirname(path.rstrip("/")) or "."


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if an output path already exists, before any expensive work starts."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match a glob pattern."""
    escaped_dir = "".join(f"\\{c}" if c in _GLOB_CHARACTERS else c for c in folder)
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{escaped_dir}/{pattern}")
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file; fail if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def copy_small_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy metadata files, such as streaming offsets, to a path that must not exist yet."""
    require_path_absent(spark, target)
    copy_args = (
        *_get_filesystem_and_path(spark, source),
        *_get_filesystem_and_path(spark, target),
    )
    conf = _get_hadoop_conf(spark)
    spark._jvm.org.apache.hadoop.fs.FileUtil.copy(*copy_args, False, conf)


class TemporaryFolder:
    """A uniquely named directory under `parent`, deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, purpose: str) -> None:
        self.path = f"{parent.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
