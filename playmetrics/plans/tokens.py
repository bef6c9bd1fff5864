"""Token counts over the lyric token-list topic (a word count with no normalising)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.functions.columns import SECOND_MS
from playmetrics.operators.scans import running_count
from playmetrics.sources.avro_topics import avro_token_lists


def occurrences(lists: DataFrame) -> DataFrame:
    """One row per list element: ts, partition, offset, record, position, token."""
    return lists.select("ts", "partition", "offset", "record", F.posexplode("elem").alias("position", "token"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time occurrences per exact token (case, spaces, Unicode form all distinguish)."""
    occ = avro_token_lists(spark, tables_dir).select(F.explode("elem").alias("token"))
    return occ.groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def token_counts_changelog(spark: SparkSession, tables_dir: str, scan_bucket_ms: int = SECOND_MS) -> DataFrame:
    """One update per occurrence: the running count of its token, occurrences ordered
    by (timestamp, partition, offset, record, position).  Scanned per (token, second) with a prefix over seconds, so a very common token is not one task."""
    occ = occurrences(avro_token_lists(spark, tables_dir))
    bucket = F.floor(F.unix_millis("ts") / F.lit(scan_bucket_ms))
    order = ["ts", "partition", "offset", "record", "position"]
    return running_count(occ, ["token"], order, bucket, "n", save_input=True).select(
        "partition", "offset", F.col("position").cast("int").alias("position"), "token", "n"
    )
