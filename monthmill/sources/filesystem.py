"""Folder listings and small-file I/O on any Hadoop file system that Spark is configured for."""

from __future__ import annotations

from contextlib import closing
from functools import cache
from typing import NamedTuple
from urllib.parse import urlsplit

from py4j.java_gateway import JavaClass, JavaObject, JVMView
from pyspark.sql import SparkSession


class StorageUsage(NamedTuple):
    """A file count and total size in bytes."""

    n_files: int
    n_bytes: int


def get_fs_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = _path_class(spark._jvm)(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


@cache
def _path_class(jvm: JVMView) -> JavaClass:
    return jvm.org.apache.hadoop.fs.Path


def qualified(spark: SparkSession, location: str) -> str:
    """Return the fully qualified location, with its scheme and absolute path."""
    fs, path = get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def resolve_path(spark: SparkSession, location: str) -> str:
    """Resolve a location if it is relative, and strip trailing slashes."""
    if not urlsplit(location).path.startswith("/"):
        location = qualified(spark, location)
    return location.rstrip("/")


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at ``location``."""
    fs, path = get_fs_and_path(spark, location)
    return fs.exists(path)


def list_entries(spark: SparkSession, folder: str) -> dict[str, bool]:
    """Return ``{name: is_folder}`` for direct children, sorted; empty if ``folder`` is missing."""
    fs, path = get_fs_and_path(spark, folder)
    statuses = fs.listStatus(path) if fs.exists(path) else ()
    return dict(
        sorted(
            (status.getPath().getName(), status.isDirectory()) for status in statuses
        )
    )


def list_visible_entries(spark: SparkSession, folder: str) -> list[str]:
    """List the entries that Spark treats as data, skipping marker files and staging directories."""
    return [
        name
        for name in list_entries(spark, folder)
        if not name.startswith(".") and (not name.startswith("_") or "=" in name)
    ]


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of direct subfolders, or an empty list if ``folder`` is missing."""
    return [
        name for name, is_folder in list_entries(spark, folder).items() if is_folder
    ]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder without overwriting. Raise ``OSError`` if the target exists."""
    fs, path = get_fs_and_path(spark, target)
    fs.mkdirs(path.getParent())
    if fs.exists(path) or not fs.rename(_path_class(spark._jvm)(source), path):
        raise OSError(f"Could not move {source} to {target}")


def get_folder_usage(spark: SparkSession, folder: str) -> StorageUsage:
    """Return the recursive file count and size of ``folder``, or zeros if it is missing."""
    fs, path = get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return StorageUsage(0, 0)
    summary = fs.getContentSummary(path)
    return StorageUsage(summary.getFileCount(), summary.getLength())


def get_data_usage(spark: SparkSession, folder: str) -> StorageUsage:
    """Like :func:`get_folder_usage`, but exclude top-level marker files and staging directories."""
    n_files, n_bytes = get_folder_usage(spark, folder)
    fs, pattern = get_fs_and_path(spark, f"{folder}/[_.]*")
    for status in fs.globStatus(pattern) or ():
        hidden_usage = get_folder_usage(spark, status.getPath().toString())
        n_files = n_files - hidden_usage.n_files
        n_bytes = n_bytes - hidden_usage.n_bytes
    return StorageUsage(n_files, n_bytes)


def write_bytes(
    spark: SparkSession, location: str, content: bytes, replace: bool = False
) -> None:
    """Write a small file. Fail if it already exists, unless ``replace`` is set."""
    fs, path = get_fs_and_path(spark, location)
    with closing(fs.create(path, replace)) as stream:
        stream.write(content)


def read_bytes(spark: SparkSession, location: str) -> bytes:
    """Read a small file as bytes."""
    fs, path = get_fs_and_path(spark, location)
    with closing(fs.open(path)) as stream:
        return bytes(stream.readAllBytes())


def write_text(
    spark: SparkSession, location: str, text: str, replace: bool = False
) -> None:
    """Like :func:`write_bytes`, but for UTF-8 text."""
    write_bytes(spark, location, text.encode(), replace)


def read_text(spark: SparkSession, location: str) -> str | None:
    """Read a small text file, or return None if it does not exist."""
    return read_bytes(spark, location).decode() if exists(spark, location) else None
