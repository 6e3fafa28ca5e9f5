"""File operations that the DataFrame API does not provide, for any file system Spark supports."""

from __future__ import annotations

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a single file rather than a folder, a glob pattern or a missing path."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isFile()


def full_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location``, so that other libraries resolve it the same way as Spark."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def read_text(spark: SparkSession, file: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, path = _get_filesystem_and_path(spark, file)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, file: str, text: str) -> None:
    """Create a small file atomically. Raises ``FileExistsError`` if it already exists."""
    fs, path = _get_filesystem_and_path(spark, file)
    _, temp_path = _get_filesystem_and_path(spark, f"{file}.{uuid.uuid4().hex}.pending")
    _write_and_close(fs.create(temp_path, False), text)
    if fs.exists(path) or not fs.rename(temp_path, path):
        raise FileExistsError(file)


def overwrite_text(spark: SparkSession, file: str, text: str) -> None:
    """Overwrite a small file. Except on object stores, a concurrent reader may briefly see an empty file."""
    fs, path = _get_filesystem_and_path(spark, file)
    _write_and_close(fs.create(path, True), text)


def _write_and_close(stream: JavaObject, text: str) -> None:
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
