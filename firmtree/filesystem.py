"""File system helpers that use the Hadoop FileSystem API to support any storage Spark can read."""

import re
import uuid

from pyspark.sql import SparkSession

from firmtree.errors import InputError

_VERSION_NAME = re.compile(r"(\d{9})-\w+")


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise ``InputError`` if it does not exist."""
    if not exists(spark, path):
        raise InputError(f"There is no file or folder at {path}.")
    return path


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return exists(spark, f"{folder}/_SUCCESS")


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of the files under ``folder``."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_versions(spark: SparkSession, folder: str) -> list[tuple[int, str]]:
    """Return ``(version, path)`` for each ``000000012-label`` entry in ``folder``, latest first."""
    matches = map(_VERSION_NAME.fullmatch, reversed(list_child_names(spark, folder)))
    return [(int(match[1]), f"{folder}/{match[0]}") for match in matches if match]


def version_path(folder: str, version: int, label: str) -> str:
    """Build the path for ``version`` in the format that ``list_versions`` parses."""
    return f"{folder}/{version:09d}-{label}"


def next_version_path(spark: SparkSession, folder: str) -> str:
    """Return a unique path numbered after every version in ``folder``, complete or not."""
    max_version = max(
        (version for version, _ in list_versions(spark, folder)), default=-1
    )
    return version_path(folder, max_version + 1, uuid.uuid4().hex[:8])


def latest_version_path(
    spark: SparkSession, folder: str, last_written: str = ""
) -> str | None:
    """Return the path of the latest complete version, or None if there is none.

    If ``last_written`` is given, that subdirectory determines whether a version is complete.
    """
    paths = (path for _, path in list_versions(spark, folder))
    return next(
        (path for path in paths if is_complete(spark, f"{path}/{last_written}")), None
    )
