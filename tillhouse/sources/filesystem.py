"""File operations missing from the DataFrame API, using the Hadoop file system for each path's URI."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import SparkSession

# Marker file indicating that a folder has been fully written.
COMPLETE_MARKER = "_COMPLETE"


class ManagedFolder(NamedTuple):
    """A folder created by this application. Its `remove` callback is the library's only delete operation."""

    path: str
    remove: Callable[[], bool]


def join_path(folder: str, *parts: str) -> str:
    """Join path segments onto `folder`. Works for both URIs and plain paths."""
    return "/".join([folder.rstrip("/"), *parts])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, so the catalog and all executors resolve the same location."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def get_data_file_sizes(spark: SparkSession, path: str) -> dict[str, int]:
    """Return sizes in bytes by URI for a file or a folder's files, skipping the hidden files that Spark ignores."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    sizes = {
        status.getPath().toString(): status.getLen()
        for status in fs.listStatus(hadoop_path)
    }
    return {
        uri: size
        for uri, size in sizes.items()
        if not uri.rpartition("/")[2].startswith(("_", "."))
    }


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.create(hadoop_path).close()


def create_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def create_managed_folder(spark: SparkSession, path: str) -> ManagedFolder:
    """Create a folder that the caller can delete later. Raise `FileExistsError` if the path exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    return ManagedFolder(
        path,
        lambda: fs.delete(hadoop_path, True) and fs.cancelDeleteOnExit(hadoop_path),
    )


def create_temporary_folder(spark: SparkSession, path: str) -> ManagedFolder:
    """Create a managed folder that is deleted on application exit unless removed earlier."""
    folder = create_managed_folder(spark, path)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return folder
