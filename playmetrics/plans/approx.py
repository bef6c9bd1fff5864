"""Approximate counts with bounded memory, for very many titles or listeners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.functions.columns import HOUR_MS, ms_to_ts, window_start_ms
from playmetrics.operators.sketches import approx_distinct, count_min_estimates, heavy_hitters
from playmetrics.sources.avro_topics import avro_plays
from playmetrics.sources.json_plays import json_plays


def approx_distinct_listeners_per_title(spark: SparkSession, tables_dir: str, lg_nominal_entries: int = 12) -> DataFrame:
    """Approximate distinct non-empty customerId texts per title (theta sketch per title)."""
    plays = avro_plays(spark, tables_dir)
    listener = F.when(F.col("customerId") != "", F.col("customerId"))
    return plays.groupBy("title").agg(approx_distinct(listener, lg_nominal_entries).cast("double").alias("listeners_est"))


def approx_title_counts_per_window(
    spark: SparkSession, tables_dir: str, size_ms: int = HOUR_MS, eps: float = 0.001, delta: float = 0.01
) -> DataFrame:
    """Plays per title per hour from a count-min sketch per hour: never under the
    true count, over it by at most eps x (plays in the hour) with probability 1 - delta."""
    plays = avro_plays(spark, tables_dir).withColumn("_w", window_start_ms("ts", size_ms))
    est = count_min_estimates(plays, ["_w"], "title", eps, delta)
    return est.select("title", ms_to_ts("_w").alias("window_start"), F.col("estimate").alias("plays_est"))


def approx_top_titles(spark: SparkSession, tables_dir: str, min_share: float = 0.01, err_share: float = 0.001) -> DataFrame:
    """Titles holding at least ``min_share`` of JSON plays, found with Misra-Gries
    summaries per task (one pass, bounded memory)."""
    hh = heavy_hitters(json_plays(spark, tables_dir), "title", min_share, err_share)
    return hh.select("title", F.col("estimate").alias("plays_est"))
