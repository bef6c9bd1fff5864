"""Streaming sources of topic records.

Records have the consumer layout (key, value, topic, partition, offset,
timestamp).  A Kafka topic is read with Spark's Kafka source when its
connector is on the classpath; a message folder (parquet files of records, as
the batch tables use) is read with the file source, which records the files it
has consumed in the query's checkpoint.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.schemas import ENVELOPE


def message_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Records from a folder of parquet record files, oldest files first.

    ``file_glob`` picks files inside the folder (for example one table's file);
    ``max_files_per_trigger`` bounds a micro-batch, which also bounds the state
    a hot key gathers per batch.
    """
    reader = spark.readStream.format("parquet").schema(ENVELOPE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def kafka_offsets(topic: str, starts: dict | None, default: str = "earliest", partitions: int | None = None) -> str:
    """``startingOffsets`` for Spark's Kafka source: a name, or JSON per partition
    (-2 is earliest, -1 latest).

    Spark wants every partition named.  With ``partitions``, the topic's number of them,
    those that ``starts`` leaves out begin at ``default``.
    """
    if not starts:
        return default
    codes = {"earliest": -2, "latest": -1}
    named = dict.fromkeys(range(partitions or 0), default) | starts
    return json.dumps({topic: {str(p): codes.get(v, v) for p, v in named.items()}})


def kafka_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starts: dict | None = None,
    max_offsets_per_trigger: int | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Records of a Kafka topic from given start positions (needs the Kafka connector)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", kafka_offsets(topic, starts, partitions=partitions))
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load().select(*[F.col(f.name) for f in ENVELOPE.fields])
