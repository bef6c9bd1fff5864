"""All-time plays per title as a running count that can move to more state partitions.

A streaming query keeps the number of state partitions it was started with.  To change it,
the stopped query's counts are read from its checkpoint and become the first input of a
new query, which goes on behind the last record of the old one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playmetrics.session import checkpoint_root
from playmetrics.sinks.encode import count_record
from playmetrics.sinks.folders import write_once
from playmetrics.sources.avro_topics import decode_messages, decoded_rows
from playmetrics.sources.tables import read_table, table_path
from playmetrics.streaming.jobs import FolderSink, start
from playmetrics.streaming.sources import message_stream

PARTITIONS = "spark.sql.shuffle.partitions"
CARRIED = "title string, plays bigint"


@contextmanager
def state_partitions(spark: SparkSession, number: int) -> Iterator[None]:
    """Queries started inside keep their state in ``number`` partitions from then on."""
    before = spark.conf.get(PARTITIONS)
    spark.conf.set(PARTITIONS, str(number))
    try:
        yield
    finally:
        spark.conf.set(PARTITIONS, before)


def start_title_totals(messages: DataFrame, out: str, partitions: int, carried: str | None = None,
                       name: str = "title_totals", **kw) -> StreamingQuery:
    """Avro plays -> every changed all-time count, published as (title, 8-byte count).

    ``carried`` is a folder of counts from an earlier query (``carry_totals``).  It is read
    as a stream too, so the checkpoint knows whether it was added, and a restart doesn't
    add it again.
    """
    spark = messages.sparkSession
    plays = decoded_rows(decode_messages(messages, "Played")).select("title", F.lit(1).cast("long").alias("plays"))
    if carried:
        plays = plays.unionByName(spark.readStream.schema(CARRIED).parquet(carried))
    totals = plays.where(F.col("title").isNotNull()).groupBy("title").agg(F.sum("plays").alias("plays"))
    sink = FolderSink(out, lambda b: b.select(*count_record(F.col("title"), F.col("plays"))))
    with state_partitions(spark, partitions):
        return start(totals, name, "update", sink, **kw)


def stored_totals(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The counts in the state of a query that ``start_title_totals`` began, as of its last finished batch."""
    return spark.read.format("statestore").load(checkpoint).select("key.title", F.col("value.sum").alias("plays"))


def carry_totals(spark: SparkSession, checkpoint: str, folder: str) -> str:
    """Write a stopped query's counts to ``folder``, once, for the query that takes over."""
    write_once(stored_totals(spark, checkpoint), folder)
    return folder


def title_totals_resized(spark: SparkSession, tables_dir: str, before: int = 4, after: int = 8, work: str | None = None) -> DataFrame:
    """Plays per title after a running count moved from ``before`` to ``after`` state partitions.

    The first query counts the first half of each topic partition's offsets, the second
    takes over its counts and goes on from there.  ``plays_before`` is a title's count at
    that point.  ``work`` holds checkpoints and published counts: called again with the same
    folder after a failure, the job continues where it stopped.
    """
    work = work or f"{checkpoint_root(spark)}/title_totals-{uuid.uuid4().hex}"
    topic = ["topic", "partition"]
    middle = F.expr("max(offset) div 2").alias("last")
    write_once(read_table(spark, tables_dir, "play_avro_messages").groupBy(*topic).agg(middle), f"{work}/positions")
    positions = F.broadcast(spark.read.parquet(f"{work}/positions"))  # one row per topic partition
    table = table_path(tables_dir, "play_avro_messages*")  # as a pattern, the table may be a folder or one file
    messages = message_stream(spark, table).join(positions, topic, "left")

    def run(part: DataFrame, name: str, partitions: int, carried: str | None = None) -> str:
        checkpoint = f"{work}/checkpoints/{name}"
        start_title_totals(part.drop("last"), f"{work}/{name}", partitions, carried, name=f"title_totals_{uuid.uuid4().hex}",
                           checkpoint=checkpoint, trigger={"availableNow": True}).awaitTermination()
        return checkpoint

    first = run(messages.where("offset <= last"), "first", before)
    carried = carry_totals(spark, first, f"{work}/carried")
    second = run(messages.where("last is null or offset > last"), "second", after, carried)
    early = spark.read.schema(CARRIED).parquet(carried).withColumnRenamed("plays", "plays_before")
    return stored_totals(spark, second).join(early, "title", "left").select("title", F.coalesce("plays_before", F.lit(0)).alias("plays_before"), "plays")
