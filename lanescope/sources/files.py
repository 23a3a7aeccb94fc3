"""File utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file rather than a directory, glob pattern or missing path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, directory: str, file_name: str, text: str) -> None:
    """Atomically create a small UTF-8 file. Raises ``FileExistsError`` if it already exists."""
    fs, target_path = _resolve_hadoop_path(spark, f"{directory}/{file_name}")
    _, staging_path = _resolve_hadoop_path(spark, f"{directory}/_{uuid.uuid4().hex}")
    stream = fs.create(staging_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(staging_path, target_path):
        raise FileExistsError(f"{directory}/{file_name}")


def replace_directory(
    spark: SparkSession, path: str, write_fn: Callable[[str], None]
) -> None:
    """Write a directory with ``write_fn``, staging it first if it replaces an existing one at ``path``.

    The existing directory stays readable until the new one is complete. It is then moved under the sibling
    ``_replaced`` directory, where cleanup is left to the owner.
    """
    fs, target_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(target_path):
        write_fn(path)
        return
    parent_dir = fs.makeQualified(target_path).getParent().toString()
    version = f"{target_path.getName()}-{uuid.uuid4().hex}"
    _, staging_path = _resolve_hadoop_path(spark, f"{parent_dir}/_draft-{version}")
    _, backup_path = _resolve_hadoop_path(spark, f"{parent_dir}/_replaced/{version}")
    write_fn(staging_path.toString())
    fs.mkdirs(backup_path.getParent())
    if not (
        fs.rename(target_path, backup_path) and fs.rename(staging_path, target_path)
    ):
        raise OSError(f"{path} could not be replaced with {staging_path.toString()}")
