"""Publishing jobs: typed tables back to topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.plans.ingest import avro_customer_ingest, avro_play_ingest, json_play_ingest
from playmetrics.plans.tokens import token_counts
from playmetrics.plans.windows import title_minute_counts_closed
from playmetrics.schemas import PLAYED_FIELDS
from playmetrics.sinks.encode import avro_values, count_record, play_json, text_count_record


def json_play_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed JSON plays back as JSON messages with no key, one per play."""
    plays = json_play_ingest(spark, tables_dir)
    return plays.select(
        "partition", "offset", F.lit(None).cast("binary").alias("key"), play_json().alias("value"), F.col("ts").alias("timestamp")
    )


def avro_play_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded Avro plays re-published, one complete container per play."""
    plays = avro_play_ingest(spark, tables_dir)
    out = avro_values(plays, "Played", PLAYED_FIELDS, ["partition", "offset", "record", "ts"])
    return out.select("partition", "offset", "record", "value", F.col("ts").alias("timestamp"))


def avro_customer_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer changes published as Avro messages, one container per change."""
    changes = avro_customer_ingest(spark, tables_dir)
    out = avro_values(changes, "Customer", ["name", "id", "country"], ["partition", "offset", "record", "ts"])
    return out.select("partition", "offset", "record", "value", F.col("ts").alias("timestamp"))


def avro_to_json_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Avro play topic bridged into the JSON play format."""
    plays = avro_play_ingest(spark, tables_dir)
    return plays.select("partition", "offset", "record", play_json().alias("value"), F.col("ts").alias("timestamp"))


def count_publish_binary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts as count-topic records (UTF-8 key, 8-byte big-endian count)."""
    counts = token_counts(spark, tables_dir)
    return counts.select(*count_record(F.col("token"), F.col("n")))


def count_publish_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed per-minute title counts as records keyed by title, count as decimal text."""
    counts = title_minute_counts_closed(spark, tables_dir)
    return counts.select(*text_count_record(F.col("title"), F.col("plays")))
