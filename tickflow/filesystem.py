"""File and directory utilities for Hadoop-compatible file systems."""

import re

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, location: str):
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _resolve_path(spark, location)
    return fs.exists(path)


def is_directory(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is an existing directory."""
    fs, path = _resolve_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isDirectory()


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path so that equivalent locations can be compared."""
    fs, path = _resolve_path(spark, location)
    return fs.makeQualified(path).toString()


def total_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, path = _resolve_path(spark, location)
    return fs.getContentSummary(path).getLength()


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = _resolve_path(spark, location)
    fs.mkdirs(path)


def make_temp_dir(spark: SparkSession, location: str) -> None:
    """Create a new temporary directory that is deleted when the application exits."""
    fs, path = _resolve_path(spark, location)
    if fs.exists(path):
        raise FileExistsError(location)
    fs.mkdirs(path)
    fs.deleteOnExit(path)


def find(spark: SparkSession, location: str, pattern: str) -> list[str]:
    """List the paths under ``location`` that match a glob pattern, relative to ``location``."""
    escaped_location = re.sub(r"([\\{}\[\]*?])", r"\\\1", location)
    fs, path = _resolve_path(spark, f"{escaped_location}/{pattern}")
    depth = pattern.count("/") + 1
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.globStatus(path))
    # Concatenate the paths in the JVM to avoid a Py4J round trip per path.
    joined_paths = (
        spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(paths).mkString(
            "\n"
        )
        if paths
        else ""
    )
    return [
        "/".join(full_path.split("/")[-depth:])
        for full_path in joined_paths.splitlines()
    ]


def set_modification_time(spark: SparkSession, location: str, epoch_ms: int) -> None:
    """Set a file's modification time. Raise ``OSError`` if it is not applied with millisecond precision."""
    fs, path = _resolve_path(spark, location)
    fs.setTimes(path, epoch_ms, -1)
    if fs.getFileStatus(path).getModificationTime() != epoch_ms:
        raise OSError(
            f"the file system of {location} cannot set a file's time to the millisecond"
        )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory without overwriting. Raise ``FileExistsError`` if the target exists."""
    fs, source_path = _resolve_path(spark, source)
    _, target_path = _resolve_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")
