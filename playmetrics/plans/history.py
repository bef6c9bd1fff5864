"""One clean play history from both play topics, kept as a table with a folder per day.

The table has numbered versions, and a version holds only the days that differ from
the ones before it.  A day is read from its newest version, so a day is replaced as a
whole, readers never see half of it, and running the job again on the same input writes
nothing.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.functions.columns import utc_day
from playmetrics.operators.dedup import drop_retries
from playmetrics.operators.enrich import SLICE_MS, enrich_as_of
from playmetrics.schemas import PLAYED_FIELDS, UNKNOWN
from playmetrics.session import saved
from playmetrics.sinks import folders
from playmetrics.sinks.tables import current_version
from playmetrics.sources.avro_topics import avro_customer_changes, decode_messages, decoded_rows, rejected_rows
from playmetrics.sources.json_plays import parse_plays
from playmetrics.sources.tables import read_table

POSITION = ["topic", "partition", "offset", "record"]


def play_history(spark: SparkSession, tables_dir: str, slice_ms: int = SLICE_MS) -> DataFrame:
    """Every play that was sent, once, with the country its customer had at the time."""
    sent = {name: drop_retries(read_table(spark, tables_dir, f"play_{name}_messages")) for name in ("json", "avro")}
    columns = [*POSITION, "ts", *PLAYED_FIELDS]
    json_plays = parse_plays(sent["json"], with_envelope=True).withColumn("record", F.lit(0))
    plays = json_plays.where("parsed").select(columns).unionByName(decoded_rows(decode_messages(sent["avro"], "Played")).select(columns))
    known = enrich_as_of(plays, avro_customer_changes(spark, tables_dir), "customerId", "id", "ts",
                         ["ts", "partition", "offset", "record"], ["country"], slice_ms=slice_ms)
    return known.select(*POSITION, "ts", utc_day("ts").alias("day"), *PLAYED_FIELDS,
                        F.coalesce("change.country", F.lit(UNKNOWN)).alias("country"))


def _newest_days(spark: SparkSession, table: str) -> dict[str, str]:
    """The folder that holds each day now."""
    days = {}
    for version in range(1, (current_version(spark, table) or 0) + 1):
        for name in folders.names(spark, f"{table}/v={version}"):
            if re.fullmatch(r"day=\d{4}-\d\d-\d\d", name):
                days[name] = f"{table}/v={version}/{name}"
    return days


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """The stored history; a filter on ``day`` reads only the folders of those days."""
    days = _newest_days(spark, table.rstrip("/"))
    if not days:
        raise FileNotFoundError(f"no history at {table}")
    return spark.read.option("basePath", table).parquet(*days.values()).drop("v")


def _digests(history: DataFrame) -> DataFrame:
    """Per day, the number of rows and a sum of row hashes that does not depend on their order."""
    columns = sorted(history.columns)
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(20, 0)")
    return history.groupBy("day").agg(F.count(F.lit(1)).alias("rows"), F.sum(row).alias("digest"))


def write_play_history(spark: SparkSession, tables_dir: str, table: str) -> list[str]:
    """Bring the history table up to date; returns the days that were written.

    Days that are stored as they should be stay as they are.  A day that has plays in the
    table but none in the topics any more (they keep records for a limited time) stays too.
    """
    table = table.rstrip("/")
    history = saved(play_history(spark, tables_dir))
    days = _digests(history)
    if _newest_days(spark, table):
        days = days.join(_digests(read_history(spark, table)), ["day", "rows", "digest"], "left_anti")
    changed = [r["day"] for r in days.select("day").collect()]  # one row per day
    if changed:
        version = (current_version(spark, table) or 0) + 1
        rows = history.where(F.col("day").isin(changed)).hint("rebalance", "day")  # files of even size, few days in each task
        if not folders.write_once(rows, f"{table}/v={version}", partition_by=["day"]):
            raise FileExistsError(f"version {version} of {table} was written by another job meanwhile")
    return sorted(str(d) for d in changed)


def quarantine_plays(spark: SparkSession, tables_dir: str, out: str) -> None:
    """Write the play messages that give no play, with the reason and the raw value."""
    from playmetrics.plans.operations import json_rejects

    columns = ["topic", "partition", "offset", "ts", "reason", "raw"]
    from_json = json_rejects(read_table(spark, tables_dir, "play_json_messages")).withColumnsRenamed({"timestamp": "ts", "value": "raw"})
    from_avro = rejected_rows(decode_messages(read_table(spark, tables_dir, "play_avro_messages"), "Played"))
    from_json.select(columns).unionByName(from_avro.select(columns)).write.parquet(out)
