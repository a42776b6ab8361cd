"""Utilities for folders and small text files on any Hadoop-compatible file system.

Jobs delete only through :func:`remove_if_owned`, which is restricted to paths owned by the current
application run: folders it created with :func:`create_unique_folder` and files written in them.
"""

from __future__ import annotations

import atexit
import logging
import tempfile
import uuid

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

_own_paths: set[str] = set()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def generate_unique_name() -> str:
    """Generate a random name that is unique across runs and attempts."""
    return uuid.uuid4().hex[:16]


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may fall back to a temporary folder, which goes with it.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        temp_dir = tempfile.TemporaryDirectory(
            prefix="gavelworks-", ignore_cleanup_errors=True
        )
        atexit.register(temp_dir.cleanup)
        folder = temp_dir.name
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_job_folder(spark: SparkSession, job: str) -> str:
    """Return a unique path under the shared folder for one job run's tables and checkpoints."""
    return f"{get_shared_folder(spark)}/gavelworks/{job}-{generate_unique_name()}"


def create_unique_folder(spark: SparkSession, prefix: str) -> str:
    """Create ``<prefix>.<unique name>`` and register it as owned, so this run can delete it."""
    folder = f"{prefix}.{generate_unique_name()}"
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if fs.exists(hadoop_path) or not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {folder}")
    _own_paths.add(folder)
    return folder


def is_owned_by_run(path: str) -> bool:
    """Return whether this run created the folder or wrote the file."""
    return path in _own_paths


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete a folder or file if this run owns it; otherwise log a warning and return False."""
    if not is_owned_by_run(path):
        log.warning("%s is no longer needed, but another run made it; leaving it", path)
        return False
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.delete(hadoop_path, True) and fs.exists(hadoop_path):
        raise OSError(f"cannot remove {path}")
    _own_paths.discard(path)
    return True


def retire(spark: SparkSession, path: str, keep_at: str) -> None:
    """Delete ``path`` if this run owns it; otherwise archive it at ``keep_at`` for its owner."""
    if is_owned_by_run(path):
        remove_if_owned(spark, path)
    else:
        _rename_if_exists(spark, path, keep_at)


def move(spark: SparkSession, folder: str, file: str, target: str) -> None:
    """Move a file out of a folder. If this run owns the folder, it also owns the moved file."""
    _rename_if_exists(spark, f"{folder}/{file}", target)
    if is_owned_by_run(folder):
        _own_paths.add(target)


def _rename_if_exists(spark: SparkSession, source: str, target: str) -> None:
    """Rename ``source`` unless an earlier attempt or concurrent process has moved or deleted it."""
    try:
        if exists(spark, source):
            rename(spark, source, target)
    except (OSError, Py4JJavaError):
        if exists(spark, source):
            raise


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. Fails if ``target`` already exists."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. Fails if it already exists."""
    folder, _, name = path.rpartition("/")
    temp_path = f"{folder}/.{name}.{generate_unique_name()}"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)
