"""Versioned tables on shared storage.

A table lives in a folder of ``v=N`` subfolders, one per write.  A write goes
to a version number no one has used and fails rather than replace existing
files; the current version is the highest committed one, so readers always see
one complete version and a failed write leaves the previous version current.
Writing the same input again produces the same content in a new version, so
reruns are harmless.  Old versions are left in place for readers still on them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from playmetrics.sinks import folders


def current_version(spark: SparkSession, root: str) -> int | None:
    """The highest version written under ``root``, or None for a table never written."""
    found = [re.fullmatch(r"v=(\d+)", name) for name in folders.names(spark, root)]
    return max((int(m.group(1)) for m in found if m), default=None)


def read_current(spark: SparkSession, root: str) -> DataFrame:
    v = current_version(spark, root)
    if v is None:
        raise FileNotFoundError(f"no version under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/v={v}")


def write_version(df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version of the table at ``root``; returns its number."""
    v = (current_version(df.sparkSession, root) or 0) + 1
    if not folders.write_once(df, f"{root.rstrip('/')}/v={v}"):
        raise FileExistsError(f"version {v} of {root} was written by another job meanwhile")
    return v
