"""Ingest jobs: topics to typed tables (batch form), and topic scans from offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.sources.avro_topics import decode_messages, decoded_rows, read_decoded
from playmetrics.sources.json_plays import json_plays
from playmetrics.sources.tables import read_table

TOPIC_SCAN_FROM_OFFSETS_SQL = """
SELECT key, value, topic, partition, "offset", "timestamp" FROM play_json_messages"""


def json_play_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every JSON play record as a typed row; unparsable values keep their row with null fields."""
    return json_plays(spark, tables_dir)


def avro_play_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every decodable Avro play container, in container order."""
    d = decoded_rows(read_decoded(spark, tables_dir, "play_avro_messages"))
    return d.select("partition", "offset", "record", "sequence", "customerId", "title", "artist", "album", "ts")


def avro_mixed_schema_ingest(messages: DataFrame) -> DataFrame:
    """Plays of a topic whose producers changed their schema over time, in one typed table."""
    d = decoded_rows(decode_messages(messages, "PlayedByAny"))
    return d.select("partition", "offset", "record", "sequence", "customerId", "title", "artist", "album", "ts")


def avro_customer_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decodable customer change, strings kept exactly as written."""
    d = decoded_rows(read_decoded(spark, tables_dir, "customer_avro_messages"))
    return d.select("partition", "offset", "record", "name", "id", "country", "ts")


def avro_token_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decodable token list, elements in written order (empty lists stay empty)."""
    d = decoded_rows(read_decoded(spark, tables_dir, "token_messages"))
    return d.select("partition", "offset", "record", "elem", "ts")


def scan_from_offsets(messages: DataFrame, starts: dict | None = None, default: str | int = "earliest") -> DataFrame:
    """Records at or after a start position per partition.

    ``starts`` maps partition -> 'earliest', 'latest' or an offset; partitions
    not named use ``default``.  Over a finished table 'latest' selects nothing:
    it means records that arrive after the job starts.
    """
    starts = dict(starts or {})

    def from_start(value, scope: F.Column) -> F.Column | None:
        if value == "latest":
            return None
        if value == "earliest":
            return scope
        return scope & (F.col("offset") >= F.lit(int(value)))

    # An OR of simple (partition, offset) predicates, so the scan can skip row groups.
    named = [from_start(v, F.col("partition") == F.lit(p)) for p, v in starts.items()]
    others = F.lit(True) if not starts else ~F.col("partition").isin(*starts)
    terms = [t for t in [*named, from_start(default, others)] if t is not None]
    if not terms:
        return messages.where(F.lit(False))
    cond = terms[0]
    for t in terms[1:]:
        cond = cond | t
    return messages.where(cond)


def topic_scan_from_offsets(spark: SparkSession, tables_dir: str, starts: dict | None = None) -> DataFrame:
    """The JSON play topic from given start positions (earliest everywhere by default)."""
    msgs = read_table(spark, tables_dir, "play_json_messages").select("key", "value", "topic", "partition", "offset", "timestamp")
    return scan_from_offsets(msgs, starts)
