"""Every intermediate count of a stream, one update per record.

Spark's update mode gives a key's count once per micro-batch: two plays that arrive
together give one update of 2.  Here they give 1 and then 2, in two linked queries:

1. ``start_numbering`` numbers the records of each micro-batch per key and appends them to
   a log, with a short table beside it: how many records the batch has of each key.
2. ``start_updates`` reads only those short tables as a stream.  It keeps one total per key
   as state and adds it to the numbers of the batch.

A key with a third of all records is numbered in slices by many tasks, and costs the state
one row per micro-batch.  Both queries write each batch once, so a restart neither loses
nor repeats an update.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from playmetrics.functions.columns import MINUTE_MS, SECOND_MS, window_key
from playmetrics.operators.scans import running_count
from playmetrics.session import checkpoint_root
from playmetrics.sinks.encode import count_record
from playmetrics.sinks.folders import ensure, write_once
from playmetrics.sources.avro_topics import decode_messages, decoded_rows
from playmetrics.streaming.jobs import Tap, accept_by_stream_time, enrich_as_of_stream, start

ORDER = ("ts", "partition", "offset", "record")
COUNTS = T.StructType().add("key", T.StringType()).add("n", T.LongType()).add("batch", T.LongType())
STARTS = T.StructType().add("key", T.StringType()).add("batch", T.LongType()).add("before", T.LongType())
TOTAL = T.StructType().add("total", T.LongType())


class _NumberingSink:
    """A ``foreachBatch`` function that appends one numbered micro-batch to the log."""

    def __init__(self, log: str, order: Sequence[str], slice_ms: int):
        self.log, self.order, self.slice_ms = log.rstrip("/"), list(order), slice_ms
        self.outputs = [f"{self.log}/records", f"{self.log}/counts"]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        records, counts = (f"{path}/batch={batch_id}" for path in self.outputs)
        time = F.floor(F.unix_millis(self.order[0]) / F.lit(self.slice_ms))
        write_once(running_count(batch, ["key"], self.order, time, "number", save_input=True), records)
        # Written last: a batch is complete for the second query once its counts are there.
        write_once(batch.sparkSession.read.parquet(records).groupBy("key").agg(F.count(F.lit(1)).alias("n")), counts)


def start_numbering(records: DataFrame, log: str, name: str, order: Sequence[str] = ORDER, slice_ms: int = SECOND_MS,
                    **kw) -> StreamingQuery:
    """Number the records of a stream per ``key`` in ``order`` (a time first), a micro-batch at a time.

    Records without a key are left out.  ``kw`` as for ``streaming.jobs.start``.
    """
    keyed = records.where(F.col("key").isNotNull()).select("key", *order)
    return start(keyed, name, "append", _NumberingSink(log, order, slice_ms), **kw)


def _add_totals(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """How many records of the key came before each of its batches."""
    batches = pd.concat(list(frames)).sort_values("batch")  # one row per batch
    total = state.get[0] if state.exists else 0
    sums = total + batches["n"].cumsum()
    state.update((int(sums.iloc[-1]),))
    yield pd.DataFrame({"key": key[0], "batch": batches["batch"], "before": sums - batches["n"]})


class _UpdateSink:
    """A ``foreachBatch`` function that gives the records of new log batches their running counts."""

    def __init__(self, log: str, out: str):
        self.records, self.out = f"{log.rstrip('/')}/records", out.rstrip("/")
        self.outputs = [self.out]

    def __call__(self, starts: DataFrame, batch_id: int) -> None:
        starts = starts.persist()  # as state may be read only once
        try:
            new = [r["batch"] for r in starts.select("batch").distinct().collect()]
            if new:
                records = starts.sparkSession.read.option("basePath", self.records).parquet(*[f"{self.records}/batch={b}" for b in new])
                counted = records.join(starts.withColumnRenamed("batch", "_batch"), (F.col("batch") == F.col("_batch")) & (records["key"] == starts["key"]))
                updates = counted.select(*count_record(records["key"], F.col("before") + F.col("number")), F.col("batch").alias("log_batch"),
                                         *[c for c in records.columns if c not in ("key", "number", "batch")])
                write_once(updates, f"{self.out}/batch={batch_id}")
        finally:
            starts.unpersist()


def start_updates(spark: SparkSession, log: str, out: str, name: str, **kw) -> StreamingQuery:
    """Publish one (key, 8-byte count) record for every record in the log, with its place in the order."""
    counts = spark.readStream.schema(COUNTS).parquet(ensure(spark, f"{log.rstrip('/')}/counts"))
    starts = counts.groupBy("key").applyInPandasWithState(_add_totals, STARTS, TOTAL, "append", GroupStateTimeout.NoTimeout)
    return start(starts, name, "append", _UpdateSink(log, out), **kw)


def read_updates(spark: SparkSession, out: str, order: Sequence[str] = ORDER) -> DataFrame:
    """Key, count and place of every update, in the order in which the counts grew."""
    return spark.read.parquet(out).select(F.col("key").cast("string").alias("key"), F.conv(F.hex("value"), 16, -10).cast("long").alias("count"),
                                          "log_batch", *order).orderBy("log_batch", *order)


# ------------------------------------------------- records to count, by job


def window_plays(messages: DataFrame, size_ms: int = MINUTE_MS, grace_ms: int | None = None) -> DataFrame:
    """Avro plays under ``title#start_end``, without those too late for their partition's stream time."""
    plays = accept_by_stream_time(decoded_rows(decode_messages(messages, "Played")), size_ms, grace_ms).where("accepted")
    return plays.withColumn("ts", F.timestamp_millis("ts_ms")).withColumn(
        "key", window_key("title", "window_ms", F.col("window_ms") + F.lit(size_ms)))


def country_plays(messages: DataFrame, change_messages: DataFrame, inner: bool = False) -> DataFrame:
    """Avro plays under the country of their customer as known so far; ``inner`` drops unknown customers."""
    plays, changes = decoded_rows(decode_messages(messages, "Played")), decoded_rows(decode_messages(change_messages, "Customer"))
    enriched = enrich_as_of_stream(plays, changes)
    return (enriched.where("matched") if inner else enriched).withColumn("key", F.col("country"))


def token_occurrences(messages: DataFrame) -> DataFrame:
    """The tokens of all lists; equal tokens of one list follow each other by their place in it."""
    lists = decoded_rows(decode_messages(messages, "Text"))
    return lists.select("ts", "partition", "offset", "record", F.posexplode("elem").alias("place", "key"))


def start_changelog(records: DataFrame, out: str, name: str, log: str | None = None, order: Sequence[str] = ORDER,
                    checkpoint: str | None = None, trigger: dict | None = None, tap: Tap | None = None) -> list[StreamingQuery]:
    """Start both queries; the log lies beside the checkpoints unless ``log`` names a folder.

    With the trigger ``availableNow`` the second query starts when the first has ended.
    """
    spark = records.sparkSession
    root = checkpoint or f"{checkpoint_root(spark)}/{name}"
    log = log or f"{root}/log"
    first = start_numbering(records, log, f"{name}-numbering", order, checkpoint=f"{root}/numbering", trigger=trigger)
    if trigger and trigger.get("availableNow"):
        first.awaitTermination()
    return [first, start_updates(spark, log, out, f"{name}-updates", checkpoint=f"{root}/updates", trigger=trigger, tap=tap)]
