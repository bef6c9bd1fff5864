"""Writing messages to a topic: a message folder, or Kafka when its connector is present."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_message_folder(messages: DataFrame, path: str, mode: str = "append") -> None:
    """Append records (key, value, and any envelope columns) as parquet to a message folder."""
    messages.write.mode(mode).parquet(path)


def write_kafka(messages: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish key/value records with Spark's Kafka sink (needs the connector on the classpath)."""
    cols = [c for c in ("key", "value") if c in messages.columns]
    (
        messages.selectExpr(*cols)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
