"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file or directory tree, or 0 if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and any missing parents. Do nothing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file as UTF-8 text."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file. Fail if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(text.encode()))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. Never overwrites an existing target."""
    fs, target_path = resolve_hadoop_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.exists(target_path.getParent()):
        fs.mkdirs(target_path.getParent())
    if not fs.rename(resolve_hadoop_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def remove_owned_folder(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a uniquely named directory that the caller created during this run."""
    fs, hadoop_path = resolve_hadoop_path(spark, own_folder)
    fs.delete(hadoop_path, True)
