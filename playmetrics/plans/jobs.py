"""Batch jobs that write their results: typed tables with quarantines, count
records with side tables, and the customer snapshot kept in step with the
change topic.  Each takes the tables folder and output locations; an output
location that already exists is an error (nothing is replaced), except for
the versioned snapshot tables, which add a new version."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.plans import customers, operations, publish, windows
from playmetrics.sinks.encode import count_record
from playmetrics.sinks.tables import read_current, write_version
from playmetrics.sinks.topics import write_message_folder
from playmetrics.sources.avro_topics import TOPIC_RECORDS, decoded_rows, read_decoded, rejected_rows
from playmetrics.sources.snapshot import read_snapshot, repeated_id_count
from playmetrics.sources.tables import read_table


def ingest_avro_topic(spark: SparkSession, tables_dir: str, table: str, out: str, quarantine: str) -> dict:
    """Decode one Avro topic table into a typed table and a quarantine of null or
    undecodable messages (raw value kept); returns row counts as run metrics."""
    decoded = read_decoded(spark, tables_dir, table).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        decoded_rows(decoded).write.parquet(out)
        rejected_rows(decoded).write.parquet(quarantine)
        counts = {r["reason"] or "decoded": r["n"] for r in decoded.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
    finally:
        decoded.unpersist()
    return {"record": TOPIC_RECORDS[table], **counts}


def ingest_json_topic(spark: SparkSession, tables_dir: str, out: str) -> dict:
    """Write the typed JSON play table; returns rows and unparsable values as run metrics."""
    from pyspark.sql import Observation

    from playmetrics.sources.json_plays import json_plays

    obs = Observation("json_ingest")
    plays = json_plays(spark, tables_dir, with_envelope=True)
    plays = plays.observe(obs, F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("parsed")).alias("unparsed"))
    plays.drop("topic", "key", "parsed").write.parquet(out)
    return obs.get


def ingest_snapshot(spark: SparkSession, tables_dir: str, out: str) -> dict:
    """Write the customer snapshot as exported; returns how many ids occur more than once."""
    read_snapshot(spark, tables_dir).write.parquet(out)
    return {"repeated_ids": repeated_id_count(spark.read.parquet(out))}


def bridge_avro_plays(spark: SparkSession, tables_dir: str, out: str) -> dict:
    """Write the Avro play topic as JSON plays; returns how many messages could not be decoded."""
    publish.avro_to_json_plays(spark, tables_dir).write.parquet(out)
    rejected = rejected_rows(read_decoded(spark, tables_dir, "play_avro_messages"))
    return {r["reason"]: r["count"] for r in rejected.groupBy("reason").count().collect()}


def quarantine_rejects(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Write every rejected payload record of the four topics with its raw value."""
    parts = [operations.json_rejects(read_table(spark, tables_dir, "play_json_messages"))
             .withColumnRenamed("timestamp", "ts").withColumnRenamed("value", "raw")]
    for table in TOPIC_RECORDS:
        parts.append(rejected_rows(read_decoded(spark, tables_dir, table)).select("topic", "partition", "offset", "ts", "reason", "raw"))
    union = parts[0].select("topic", "partition", "offset", "ts", "reason", "raw")
    for p in parts[1:]:
        union = union.unionByName(p)
    union.write.parquet(out)


def publish_title_window_counts(spark: SparkSession, tables_dir: str, counts_out: str, late_out: str,
                                size_ms: int = 60_000) -> None:
    """Window counts as count records (title#start_end, 8-byte count), with the
    plays dropped as too late written as a side table next to them."""
    counts = windows.title_window_counts(spark, tables_dir, size_ms)
    write_message_folder(counts.select(*count_record(F.col("key"), F.col("plays"))), counts_out, mode="errorifexists")
    windows.late_plays(spark, tables_dir, size_ms).write.parquet(late_out)


def refresh_snapshot_from_updates(spark: SparkSession, tables_dir: str, table_root: str) -> int:
    """Replace the snapshot-layout table built from the change topic with a new version."""
    return write_version(customers.snapshot_from_updates(spark, tables_dir), table_root)


def merge_changes_into_snapshot(spark: SparkSession, tables_dir: str, table_root: str) -> int:
    """Upsert the latest change of every customer into the stored snapshot table.

    The first run starts from the exported snapshot; later runs from the
    table's current version.  The new version is written before it becomes
    current, and merging the same changes again yields the same rows.
    """
    try:
        base: DataFrame = read_current(spark, table_root)
    except FileNotFoundError:
        base = read_snapshot(spark, tables_dir)
    merged = customers.merge_snapshot(base, customers.snapshot_from_updates(spark, tables_dir))
    # the new version goes to a new folder, so reading the current one while writing is safe
    return write_version(merged, table_root)
