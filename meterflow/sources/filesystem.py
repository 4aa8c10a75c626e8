"""Helpers for Hadoop-compatible file systems and the shared scratch space."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import SparkSession

# The marker file that Spark creates in a folder after committing a write.
_SUCCESS = "_SUCCESS"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_same_path(spark: SparkSession, left: str, right: str) -> bool:
    (left_fs, left_path), (right_fs, right_path) = _resolve_hadoop_path(
        spark, left
    ), _resolve_hadoop_path(spark, right)
    return left_fs.makeQualified(left_path).equals(right_fs.makeQualified(right_path))


def is_committed(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a commit marker."""
    return exists(spark, f"{folder}/{_SUCCESS}")


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Create the commit marker, which Spark does not write after a dynamic partition overwrite."""
    touch(spark, f"{folder}/{_SUCCESS}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def make_unique_path(parent: str) -> str:
    """Return a unique path under ``parent``."""
    return f"{parent}/{uuid.uuid4().hex}"


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique staging path that is deleted on success and kept for recovery on failure."""
    folder = make_unique_path(parent)
    yield folder
    # Delete the commit marker first, so a partially deleted folder is never treated as committed.
    for path in (f"{folder}/{_SUCCESS}", folder):
        fs, hadoop_path = _resolve_hadoop_path(spark, path)
        fs.delete(hadoop_path, True)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder for intermediate tables, which is shared by all executors and survives executor loss.

    It is located under ``spark.checkpoint.dir``. Only a local session may leave that unset, in which case
    a temporary folder is used for the lifetime of the process.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return f"{checkpoint_dir.rstrip('/')}/meterflow"
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_process_temp_folder()


@cache
def _get_process_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="meterflow-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder
