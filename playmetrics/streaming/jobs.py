"""Structured Streaming forms of the counting jobs.

The operators are the batch ones where Spark allows it; what differs is the
clock and the emission:

* window counts run on record time in update output mode: every trigger
  publishes the counts that changed.  Late plays are judged either by Spark's
  watermark (one day less one window behind the greatest record time across
  partitions) or, exactly as the batch job does, by a stream time kept per
  topic partition in state;
* closed-window counts use a one-minute watermark and append mode, so each
  window is published once, after it closes;
* the snapshot country count joins a static snapshot and emits the whole table
  (complete mode) on every trigger;
* the change-stream country count keeps, per customer id, the changes seen so
  far in Spark's state store and enriches each play as it arrives
  (``applyInPandasWithState``); a later change never revises an earlier play.

Every query writes through ``foreachBatch`` into one folder per micro-batch
(a replayed batch is written unless its folder is complete), and keeps its progress in a checkpoint
under ``spark.checkpoint.dir``: a restart resumes where it stopped, without
losing or repeating a record.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from playmetrics.functions.columns import MINUTE_MS, customer_number, window_key
from playmetrics.operators.counts import grace_ms_for
from playmetrics.schemas import UNKNOWN
from playmetrics.session import checkpoint_root
from playmetrics.sinks.encode import count_record, text_count_record
from playmetrics.sinks.folders import exists, names, write_once
from playmetrics.sources.avro_topics import decode_messages, decoded_rows, rejected_rows
from playmetrics.sources.json_plays import parse_plays

Tap = Callable[[str, int, list[Row]], None]

# ------------------------------------------------------------------ sinks


class FolderSink:
    """A ``foreachBatch`` function writing micro-batch N to ``{path}/batch=N``, once.

    A batch folder appears only when it is complete.  A batch replayed after a restart is
    therefore written if its first run failed, and left as it is if that run finished.
    """

    def __init__(self, path: str, transform: Callable[[DataFrame], DataFrame] | None = None):
        self.outputs = {path.rstrip("/"): transform or (lambda batch: batch)}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        for path, transform in self.outputs.items():
            write_once(transform(batch), f"{path}/batch={batch_id}")


def kafka_batch_sink(bootstrap_servers: str, topic: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function publishing each micro-batch's (key, value)
    records to a Kafka topic (needs the Kafka connector).  Kafka appends, so a
    batch replayed after a failure is published again: consumers see every
    update at least once, and a compacted topic keeps the latest per key."""
    from playmetrics.sinks.topics import write_kafka

    def write(batch: DataFrame, batch_id: int) -> None:
        write_kafka(transform(batch) if transform else batch, bootstrap_servers, topic)

    return write


class TapSink:
    """Another sink's ``foreachBatch`` function that also shows what it wrote.

    ``tap`` gets the folder of the batch, its number of rows and up to ``rows`` of them, read
    back from what was written: nothing is computed twice, and results can't change.  A tap
    that fails is logged and stops nothing.
    """

    def __init__(self, sink: FolderSink, tap: Tap, rows: int = 10):
        self.sink, self.outputs, self.tap, self.rows = sink, sink.outputs, tap, rows

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.sink(batch, batch_id)
        for path in self.outputs:
            folder = f"{path}/batch={batch_id}"
            try:
                written = batch.sparkSession.read.parquet(folder)
                self.tap(folder, written.count(), written.take(self.rows))
            except Exception:
                logging.getLogger(__name__).exception("tap on %s", folder)


def start(
    df: DataFrame,
    name: str,
    output_mode: str,
    sink,
    checkpoint: str | None = None,
    trigger: dict | None = None,
    tap: Tap | None = None,
) -> StreamingQuery:
    """Start a query with its own checkpoint (default ``{spark.checkpoint.dir}/{name}``).

    ``trigger`` is passed to ``DataStreamWriter.trigger``, for example
    ``{"availableNow": True}`` to drain the input and stop, or
    ``{"processingTime": "10 seconds"}`` to run until stopped.  A query without progress
    would take the batch folders of another one for its own, so it can't start on them.
    ``tap`` is shown a few rows of every batch a folder sink has written (``TapSink``).
    """
    spark = df.sparkSession
    cp = checkpoint or f"{checkpoint_root(spark)}/{name}"
    if not exists(spark, f"{cp}/metadata"):
        for path in getattr(sink, "outputs", ()):
            if any(n.startswith("batch=") for n in names(spark, path)):
                raise FileExistsError(f"{path} holds the output of another query; a new checkpoint needs a new folder")
    sink = TapSink(sink, tap) if tap else sink
    w = df.writeStream.queryName(name).outputMode(output_mode).option("checkpointLocation", cp).foreachBatch(sink)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def start_console(df: DataFrame, name: str, output_mode: str, checkpoint: str | None = None,
                  trigger: dict | None = None, rows: int = 20) -> StreamingQuery:
    """Print the result table (or its changes) on each trigger, for watching a query."""
    cp = checkpoint or f"{checkpoint_root(df.sparkSession)}/{name}"
    w = (df.writeStream.queryName(name).outputMode(output_mode).format("console")
         .option("numRows", str(rows)).option("truncate", "false").option("checkpointLocation", cp))
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


# ---------------------------------------------------------------- ingest


def json_ingest_stream(messages: DataFrame) -> DataFrame:
    """Typed JSON plays; the count of unparsable values is published as an
    observed metric ``json_ingest.unparsed`` in each progress report."""
    plays = parse_plays(messages, with_envelope=True)
    return plays.observe(
        "json_ingest", F.count(F.lit(1)).alias("rows"), F.count_if(~F.col("parsed")).alias("unparsed")
    ).drop("topic", "key", "parsed")


class AvroIngestSink(FolderSink):
    """Write the decoded records and the rejected messages of each micro-batch."""

    def __init__(self, table_path: str, quarantine_path: str):
        self.outputs = {table_path.rstrip("/"): decoded_rows, quarantine_path.rstrip("/"): rejected_rows}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            super().__call__(batch, batch_id)
        finally:
            batch.unpersist()


def start_avro_ingest(
    messages: DataFrame, record: str, table_path: str, quarantine_path: str, name: str,
    fail_fast: bool = False, **kw
) -> StreamingQuery:
    """Decode an Avro topic stream into a typed table plus a quarantine."""
    decoded = decode_messages(messages, record, fail_fast=fail_fast)
    return start(decoded, name, "append", AvroIngestSink(table_path, quarantine_path), **kw)


# ------------------------------------------------------------ window counts


def window_count_updates(plays: DataFrame, size_ms: int = MINUTE_MS, grace_ms: int | None = None) -> DataFrame:
    """Per (title, window) running counts; late plays count while the watermark
    (greatest record time less the grace) has not passed their window."""
    grace = grace_ms_for(size_ms) if grace_ms is None else grace_ms
    counts = (
        plays.where(F.col("title").isNotNull())
        .withWatermark("ts", f"{grace} milliseconds")
        .groupBy(F.window("ts", f"{size_ms} milliseconds").alias("w"), "title")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    start_ms, end_ms = F.unix_millis("w.start"), F.unix_millis("w.end")
    return counts.select(
        "title", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        window_key("title", start_ms, end_ms).alias("key"), "plays",
    )


STREAM_TIME_STATE = T.StructType([T.StructField("stream_ms", T.LongType())])


def _stream_time_in_state(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per topic partition: running maximum of record time in offset order,
    continued from the stream time kept in state."""
    pdf = pd.concat(list(frames), ignore_index=True).sort_values(["offset", "record"], kind="stable")
    per_offset = pdf.groupby("offset")["ts_ms"].transform("max").to_numpy()
    running = np.maximum.accumulate(per_offset)
    if state.exists:
        running = np.maximum(running, state.get[0])
    pdf["stream_ms"] = running
    state.update((int(running[-1]),))
    yield pdf


def accept_by_stream_time(plays: DataFrame, size_ms: int = MINUTE_MS, grace_ms: int | None = None) -> DataFrame:
    """Plays with ``accepted``: the play's window ends after its partition's
    stream time less the grace.  Exact per-partition stream time, as the batch
    job computes it, for records that arrive in offset order per partition."""
    grace = grace_ms_for(size_ms) if grace_ms is None else grace_ms
    cols = plays.select("topic", "partition", "offset", "record", "title", F.unix_millis("ts").alias("ts_ms"))
    out = T.StructType([*cols.schema.fields, T.StructField("stream_ms", T.LongType())])
    timed = cols.groupBy("topic", "partition").applyInPandasWithState(
        _stream_time_in_state, out, STREAM_TIME_STATE, "append", GroupStateTimeout.NoTimeout
    )
    start_ms = F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(size_ms))
    return timed.withColumn("window_ms", start_ms).withColumn(
        "accepted", F.col("window_ms") + F.lit(size_ms) > F.col("stream_ms") - F.lit(grace)
    )


def start_title_window_counts(messages: DataFrame, out: str, name: str = "title_window_counts",
                              size_ms: int = MINUTE_MS, grace_ms: int | None = None,
                              per_partition: bool = False, **kw) -> StreamingQuery:
    """Avro plays -> every changed window count, published as (title#start_end, 8-byte count).

    By default late plays are judged by Spark's watermark (greatest record
    time less the grace, across partitions).  With ``per_partition`` each topic
    partition keeps its own stream time in state, as the batch job does; the
    count state then keeps every window (no watermark to evict them).
    """
    plays = decoded_rows(decode_messages(messages, "Played"))
    if per_partition:
        accepted = accept_by_stream_time(plays, size_ms, grace_ms).where("accepted")
        counts = accepted.groupBy("title", "window_ms").agg(F.count(F.lit(1)).alias("plays"))
        updates = counts.select(
            "title", window_key("title", "window_ms", F.col("window_ms") + F.lit(size_ms)).alias("key"), "plays"
        )
    else:
        updates = window_count_updates(plays, size_ms, grace_ms)
    sink = FolderSink(out, lambda b: b.select(*count_record(F.col("key"), F.col("plays"))))
    return start(updates, name, "update", sink, **kw)


def start_late_plays(messages: DataFrame, out: str, name: str = "late_plays", size_ms: int = MINUTE_MS,
                     grace_ms: int | None = None, **kw) -> StreamingQuery:
    """The plays the per-partition window count drops as too late, written as a
    side table with their window start, stream time and lateness."""
    plays = decoded_rows(decode_messages(messages, "Played"))
    late = accept_by_stream_time(plays, size_ms, grace_ms).where(~F.col("accepted")).select(
        "partition", "offset", "record", "title", F.timestamp_millis("ts_ms").alias("ts"),
        F.timestamp_millis("window_ms").alias("window_start"), F.timestamp_millis("stream_ms").alias("stream_time"),
        (F.col("stream_ms") - F.col("ts_ms")).alias("lateness_ms"),
    )
    return start(late, name, "append", FolderSink(out), **kw)


def closed_window_counts(plays: DataFrame, size_ms: int = MINUTE_MS, delay_ms: int = MINUTE_MS) -> DataFrame:
    """Final per-window title counts, each emitted once when the watermark passes its end."""
    counts = (
        plays.withWatermark("ts", f"{delay_ms} milliseconds")
        .groupBy(F.window("ts", f"{size_ms} milliseconds").alias("w"), "title")
        .agg(F.count(F.lit(1)).alias("plays"))
    )
    return counts.select("title", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "plays")


def start_title_minute_counts_closed(messages: DataFrame, out: str, name: str = "title_minute_counts_closed",
                                     **kw) -> StreamingQuery:
    """JSON plays -> closed one-minute counts, published as (title, decimal text)."""
    closed = closed_window_counts(parse_plays(messages))
    sink = FolderSink(out, lambda b: b.select(*text_count_record(F.col("title"), F.col("plays"))))
    return start(closed, name, "append", sink, **kw)


def start_title_minute_counts_processing_time(messages: DataFrame, out: str,
                                              name: str = "title_minute_counts_processing_time",
                                              size_ms: int = MINUTE_MS, delay_ms: int = MINUTE_MS,
                                              **kw) -> StreamingQuery:
    """JSON plays stamped with the trigger's processing time, counted per
    window behind a watermark and published once per
    window as (title, decimal text).  Results depend on when records arrive: a
    short run over old data publishes nothing until a later trigger closes the
    window."""
    plays = parse_plays(messages).withColumn("ts", F.current_timestamp())
    sink = FolderSink(out, lambda b: b.select(*text_count_record(F.col("title"), F.col("plays"))))
    return start(closed_window_counts(plays, size_ms, delay_ms), name, "append", sink, **kw)


# ---------------------------------------------------------- country counts


def snapshot_country_counts(messages: DataFrame, snapshot: DataFrame) -> DataFrame:
    """All-time plays per country against a static snapshot (whole table per trigger)."""
    plays = parse_plays(messages).select(customer_number("customerId").alias("_id"))
    snap = snapshot.select("id", "country")
    joined = plays.join(snap, plays["_id"] == snap["id"], "left")
    return joined.select(F.coalesce("country", F.lit(UNKNOWN)).alias("country")).groupBy("country").agg(
        F.count(F.lit(1)).alias("plays")
    )


def start_country_counts_snapshot(messages: DataFrame, snapshot: DataFrame, out: str,
                                  name: str = "country_counts_snapshot", **kw) -> StreamingQuery:
    return start(snapshot_country_counts(messages, snapshot), name, "complete", FolderSink(out), **kw)


ENRICHED = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("record", T.IntegerType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("customerId", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("customerName", T.StringType()),
        T.StructField("matched", T.BooleanType()),
    ]
)
#: A customer's changes in order, as one list per field.
CHANGE_ORDER = ["ev_ms", "partition", "offset", "record"]
CHANGE_FIELDS = [*CHANGE_ORDER, "name", "country"]
CHANGES_STATE = "ev_ms array<bigint>, partition array<int>, offset array<bigint>, record array<int>, name array<string>, country array<string>"


def _as_of_in_state(key, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Per customer id: merge this batch's changes into the stored ones, then
    give each of the batch's plays the latest change at or before its time."""
    pdf = pd.concat(list(frames), ignore_index=True)
    history = pd.DataFrame(dict(zip(CHANGE_FIELDS, state.get)) if state.exists else {f: [] for f in CHANGE_FIELDS})
    arrived = pdf.loc[pdf["ev_kind"] == 0, CHANGE_FIELDS]
    if len(arrived):
        history = (pd.concat([history, arrived]) if len(history) else arrived).sort_values(CHANGE_ORDER, kind="stable", ignore_index=True)
        lists = [history[f].astype("int64").tolist() for f in CHANGE_ORDER]
        state.update((*lists, *[[None if pd.isna(v) else v for v in history[f]] for f in ("name", "country")]))
    plays = pdf[pdf["ev_kind"] == 1].reset_index(drop=True)
    if len(plays):
        latest = np.searchsorted(history["ev_ms"].to_numpy("int64"), plays["ev_ms"].to_numpy("int64"), side="right") - 1
        found = history[["name", "country"]].reindex(latest).reset_index(drop=True)  # -1: no change yet
        matched = pd.Series(latest >= 0)
        yield pd.DataFrame({
            **{f: plays[f] for f in ("partition", "offset", "record")}, "ts": pd.to_datetime(plays["ev_ms"], unit="ms", utc=True),
            **{f: plays[f] for f in ("customerId", "title", "artist")}, "country": found["country"].where(matched, UNKNOWN),
            "customerName": found["name"].where(matched, UNKNOWN), "matched": matched,
        })


def enrich_as_of_stream(plays: DataFrame, changes: DataFrame, spread: int = 4) -> DataFrame:
    """Streaming as-of enrichment: each play takes the latest change of its
    customer id (exact text) at or before its time among the changes that have
    arrived so far.  Plays without an id skip the state entirely.

    The plays of one customer are spread over ``spread`` groups, so that a shared account
    with most of the plays doesn't wait for one task; each group keeps the customer's
    changes.  A query keeps the number it was started with.
    """
    common = ["ckey", "slot", "ev_kind", "ev_ms", "partition", "offset", "record", "customerId", "title", "artist", "name", "country"]
    none = F.lit(None).cast("string")
    ch = changes.where(F.col("id").isNotNull()).select(
        F.col("id").alias("ckey"), F.explode(F.sequence(F.lit(0), F.lit(spread - 1))).alias("slot"), F.lit(0).alias("ev_kind"),
        F.unix_millis("ts").alias("ev_ms"), "partition", "offset", "record",
        none.alias("customerId"), none.alias("title"), none.alias("artist"), "name", "country",
    )
    keyed = plays.where(F.col("customerId").isNotNull()).select(
        F.col("customerId").alias("ckey"), F.pmod(F.hash("partition", "offset", "record"), F.lit(spread)).alias("slot"), F.lit(1).alias("ev_kind"),
        F.unix_millis("ts").alias("ev_ms"), "partition", "offset", "record", "customerId", "title", "artist", none.alias("name"), none.alias("country"),
    )
    enriched = keyed.select(*common).unionByName(ch.select(*common)).groupBy("ckey", "slot").applyInPandasWithState(
        _as_of_in_state, ENRICHED, CHANGES_STATE, "append", GroupStateTimeout.NoTimeout
    )
    keyless = plays.where(F.col("customerId").isNull()).select(
        "partition", "offset", "record", "ts", "customerId", "title", "artist",
        F.lit(UNKNOWN).alias("country"), F.lit(UNKNOWN).alias("customerName"), F.lit(False).alias("matched"),
    )
    return enriched.unionByName(keyless)


def start_country_counts_latest_customer(play_messages: DataFrame, change_messages: DataFrame, out: str,
                                         name: str = "country_counts_latest_customer", inner: bool = False,
                                         **kw) -> StreamingQuery:
    """Avro plays enriched from the change stream -> every changed country count,
    published as (country, 8-byte count).  ``inner`` drops plays with no known customer."""
    plays = decoded_rows(decode_messages(play_messages, "Played"))
    changes = decoded_rows(decode_messages(change_messages, "Customer"))
    enriched = enrich_as_of_stream(plays, changes)
    if inner:
        enriched = enriched.where("matched")
    counts = enriched.groupBy("country").agg(F.count(F.lit(1)).alias("plays"))
    sink = FolderSink(out, lambda b: b.select(*count_record(F.col("country"), F.col("plays"))))
    return start(counts, name, "update", sink, **kw)


# ------------------------------------------------------ tokens and customers


def token_count_updates(token_messages: DataFrame) -> DataFrame:
    lists = decoded_rows(decode_messages(token_messages, "Text"))
    return lists.select(F.explode("elem").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))


def start_token_counts(token_messages: DataFrame, out: str, name: str = "token_counts", **kw) -> StreamingQuery:
    """Every changed token count, published as (token, 8-byte count)."""
    sink = FolderSink(out, lambda b: b.select(*count_record(F.col("token"), F.col("n"))))
    return start(token_count_updates(token_messages), name, "update", sink, **kw)


def latest_customer_updates(change_messages: DataFrame) -> DataFrame:
    changes = decoded_rows(decode_messages(change_messages, "Customer"))
    order = F.struct("ts", "partition", "offset", "record")
    return changes.groupBy("id").agg(F.max_by(F.struct("name", "country", "ts", "partition", "offset", "record"), order).alias("c")).select(
        "id", "c.*"
    )


def start_latest_customer(change_messages: DataFrame, out: str, name: str = "latest_customer", **kw) -> StreamingQuery:
    """Maintain the latest change per customer id as a changelog of upserts."""
    return start(latest_customer_updates(change_messages), name, "update", FolderSink(out), **kw)


def read_latest_customers(spark: SparkSession, path: str) -> DataFrame:
    """Compact the upsert changelog written by ``start_latest_customer``: one row per id."""
    log = spark.read.parquet(path)
    order = F.struct("ts", "partition", "offset", "record")
    return log.groupBy("id").agg(F.max_by(F.struct("name", "country", "ts"), order).alias("c")).select("id", "c.*")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All micro-batch folders written by a ``FolderSink``, with ``batch``."""
    return spark.read.parquet(path)


def start_topic_scan(messages: DataFrame, out: str, starts: dict | None = None, name: str = "topic_scan",
                     existing: DataFrame | None = None, checkpoint: str | None = None, **kw) -> StreamingQuery:
    """Deliver every record at or after its partition's start position once.

    Consumed positions live in the query checkpoint (files for a message
    folder, offsets for Kafka), so a restart resumes after the last processed
    record; ``starts`` maps partition -> 'earliest', 'latest' or an offset.

    For 'latest' over a message folder, ``existing`` holds the records already there (the
    folder read as a table).  Their last offsets are kept beside the checkpoint, so that
    a restart delivers what arrived since the first start.
    """
    from playmetrics.plans.ingest import scan_from_offsets

    spark, starts = messages.sparkSession, dict(starts or {})
    if "latest" in starts.values():
        if existing is None:
            raise ValueError("'latest' needs the records that are already there")
        checkpoint = checkpoint or f"{checkpoint_root(spark)}/{name}"
        ends = f"{checkpoint}-start/ends"
        write_once(existing.groupBy("partition").agg((F.max("offset") + 1).alias("end")), ends)
        known = {r["partition"]: r["end"] for r in spark.read.parquet(ends).collect()}  # one row per partition
        starts = {p: known.get(p, "earliest") if v == "latest" else v for p, v in starts.items()}
    return start(scan_from_offsets(messages, starts), name, "append", FolderSink(out), checkpoint=checkpoint, **kw)
