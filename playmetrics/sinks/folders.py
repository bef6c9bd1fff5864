"""Folders that appear on shared storage whole or not at all."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def _files(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path for it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    files, target = _files(spark, path)
    return files.exists(target)


def names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if it doesn't exist."""
    files, target = _files(spark, path)
    return [f.getPath().getName() for f in files.listStatus(target)] if files.exists(target) else []


def ensure(spark: SparkSession, path: str) -> str:
    """Make the folder unless it exists, for a stream that starts before its first input."""
    files, target = _files(spark, path)
    files.mkdirs(target)
    return path


def write_once(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> bool:
    """Write ``df`` as the parquet folder ``path``, unless that exists; True if written.

    The files go to a new folder beside it, which readers skip, and get their final name
    in one step when all are there.  A write that fails therefore leaves no folder of that
    name, and the next one starts afresh.
    """
    spark = df.sparkSession
    if exists(spark, path):
        return False
    parent, _, name = path.rstrip("/").rpartition("/")
    files, attempt = _files(spark, f"{parent}/_attempts/{name}-{uuid.uuid4().hex}")
    try:
        df.write.partitionBy(*partition_by).parquet(attempt.toString())
        if exists(spark, path) or not files.rename(attempt, _files(spark, path)[1]):
            raise FileExistsError(f"{path} was written by another job meanwhile")
    except BaseException:
        files.delete(attempt, True)
        raise
    return True
