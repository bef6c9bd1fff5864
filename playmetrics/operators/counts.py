"""Counting operators: by key, by event-time window, top-k, lateness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.functions.columns import epoch_ms, ms_to_ts, window_key, window_start_ms
from playmetrics.operators.scans import running_max


def count_by(df: DataFrame, cols: Sequence[str], name: str = "plays") -> DataFrame:
    """Rows per group (partial aggregation absorbs hot keys before the shuffle)."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def with_window(df: DataFrame, size_ms: int, ts_col: str = "ts", prefix: str = "window") -> DataFrame:
    """Add epoch-aligned tumbling window bounds ``{prefix}_start`` / ``{prefix}_end``
    (timestamps) and ``_wstart_ms`` (epoch ms) for ``ts_col``."""
    return (
        df.withColumn("_wstart_ms", window_start_ms(ts_col, size_ms))
        .withColumn(f"{prefix}_start", ms_to_ts("_wstart_ms"))
        .withColumn(f"{prefix}_end", ms_to_ts(F.col("_wstart_ms") + F.lit(size_ms)))
    )


def count_by_window(df: DataFrame, key_cols: Sequence[str], size_ms: int, ts_col: str = "ts", name: str = "plays") -> DataFrame:
    """Rows per (keys, tumbling window); an empty window gives no row."""
    w = with_window(df, size_ms, ts_col)
    return w.groupBy(*key_cols, "_wstart_ms").agg(F.count(F.lit(1)).alias(name)).select(
        *key_cols,
        ms_to_ts("_wstart_ms").alias("window_start"),
        ms_to_ts(F.col("_wstart_ms") + F.lit(size_ms)).alias("window_end"),
        F.col("_wstart_ms"),
        name,
    )


def with_window_key(df: DataFrame, title_col: str, size_ms: int) -> DataFrame:
    """Add ``key`` = ``title#start_end`` from ``_wstart_ms``."""
    return df.withColumn("key", window_key(title_col, "_wstart_ms", F.col("_wstart_ms") + F.lit(size_ms)))


def rank_within(df: DataFrame, group_cols: Sequence[str], count_col: str, k: int) -> DataFrame:
    """Keep rows whose rank (1 + rows of the group with a strictly greater count)
    is at most ``k``; ties at the boundary are all kept."""
    w = Window.partitionBy(*group_cols).orderBy(F.col(count_col).desc())
    return df.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


def with_stream_time(plays: DataFrame, group_cols: Sequence[str] = ("topic", "partition")) -> DataFrame:
    """Add ``stream_time`` = greatest ``ts`` among rows of the same topic partition
    at or before the row's offset (the clock a per-partition stream task sees)."""
    return running_max(plays, list(group_cols), "offset", "ts", "stream_time", inclusive=True, save_input=True)


def grace_ms_for(size_ms: int, retention_ms: int = 86_400_000) -> int:
    """Default lateness allowance: one day less one window."""
    return retention_ms - size_ms


def window_accepted(size_ms: int, grace_ms: int):
    """Predicate over rows with ``_wstart_ms`` and ``stream_time``: the window is still open."""
    end = F.col("_wstart_ms") + F.lit(size_ms)
    return end > epoch_ms("stream_time") - F.lit(grace_ms)
