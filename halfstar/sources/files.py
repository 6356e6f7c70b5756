"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import SparkSession


def _get_java_class(spark: SparkSession, name: str) -> Any:
    return getattr(spark.sparkContext._jvm, name)


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()),
        hadoop_path,
    )


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def names_descending(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Return the base names of the paths matching a glob pattern, in descending order."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    statuses = fs.globStatus(hadoop_path) or []
    return (status.getPath().getName() for status in reversed(statuses))


def create_dir(spark: SparkSession, folder: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def create_temp_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted on application exit."""
    folder = f"{parent}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` that is deleted on context exit."""
    folder = create_temp_dir(spark, parent, prefix)
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically, so readers never see a partial write."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    commit_path(spark, temp_path, path)


def commit_path(spark: SparkSession, draft: str, path: str) -> None:
    """Rename a fully written file or directory to its final ``path``, which must not exist."""
    fs, target_path = _get_filesystem_and_path(spark, path)
    if fs.exists(target_path) or not fs.rename(
        _get_filesystem_and_path(spark, draft)[1], target_path
    ):
        raise FileExistsError(path)


def fingerprint(spark: SparkSession, *paths: str) -> str:
    """Hash the names, sizes and modification times of all data files under ``paths``."""
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    digests = (
        f"hex(bit_xor(xxhash64({seed}, path, length, modificationTime)))"
        for seed in (0, 1)
    )
    return files_df.selectExpr(
        f"concat_ws('', hex(count(1)), {', '.join(digests)})"
    ).first()[0]
