"""Hadoop file system operations that DataFrame readers and writers do not provide.

Only directories allocated by ``allocate_folder_path`` in this process can be deleted, so a job
can never delete a path supplied by a user, the configuration or the data.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import SparkSession

_owned_folders: set[str] = set()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_child_names(spark: SparkSession, folder: str, prefix: str = "") -> list[str]:
    """Return the sorted entry names starting with ``prefix``, or ``[]`` if ``folder`` is missing."""
    fs, hadoop_path = _resolve(spark, folder)
    children = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (child.getPath().getName() for child in children)
    return sorted(name for name in names if name.startswith(prefix))


def get_folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under ``folder``."""
    fs, hadoop_path = _resolve(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"could not create {path}")


def to_literal_path(uri: str) -> str:
    """Decode an ``inputFiles`` URI and escape glob characters so it matches only that file."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Move ``source`` to a ``destination`` that must not exist yet."""
    require_absent(spark, destination)
    fs, destination_path = _resolve(spark, destination)
    if not fs.rename(_resolve(spark, source)[1], destination_path):
        raise OSError(f"could not move {source} to {destination}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 metadata file."""
    fs, hadoop_path = _resolve(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small metadata file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _resolve(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def allocate_folder_path(parent: str, prefix: str) -> str:
    """Allocate a unique path under ``parent`` that this process may later ``discard``."""
    path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    _owned_folders.add(path)
    return path


def discard(spark: SparkSession, path: str) -> bool:
    """Delete a directory if it or its parent came from ``allocate_folder_path``.

    Returns whether the deletion was allowed.
    """
    if _owned_folders.isdisjoint([path, path.rpartition("/")[0]]):
        return False
    fs, hadoop_path = _resolve(spark, path)
    fs.delete(hadoop_path, True)
    _owned_folders.discard(path)
    return True


@contextmanager
def published(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging directory next to ``path`` and rename it to ``path`` on success.

    A failed run leaves no partial output at ``path``, and the staging directory is cleaned up on
    a best-effort basis. An existing ``path`` raises ``FileExistsError`` and is left unchanged.
    """
    require_absent(spark, path)
    parent, _, name = qualify_path(spark, path).rpartition("/")
    staging_path = allocate_folder_path(parent, f"_{name}.unfinished")
    try:
        yield staging_path
        rename(spark, staging_path, path)
    finally:
        discard(spark, staging_path)
