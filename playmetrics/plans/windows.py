"""Plays per title (or artist) per event-time tumbling window.

Two clocks appear here.  The changelog-style counts use record time with a
per-partition stream time: a play is dropped when its window ended more than
the grace period before the greatest record time its partition had reached
(one day less one window by default).  The closed-window count uses a
watermark: a window is final once the greatest record time passes its end
plus the delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmetrics.functions.columns import HOUR_MS, MINUTE_MS, epoch_ms, ms_to_ts, utc_day, window_start_ms
from playmetrics.operators.counts import (
    count_by_window,
    grace_ms_for,
    rank_within,
    window_accepted,
    with_stream_time,
    with_window,
    with_window_key,
)
from playmetrics.operators.dedup import drop_retries
from playmetrics.session import saved
from playmetrics.sources.avro_topics import avro_plays, decode_messages, decoded_rows
from playmetrics.sources.json_plays import JSON_PLAYS_CTE, json_plays
from playmetrics.sources.tables import read_table

TOP_TITLES_PER_WINDOW_SQL = f"""
WITH {JSON_PLAYS_CTE},
counts AS (
  SELECT epoch_ms(ts) // 3600000 * 3600000 AS w, title, count(*) AS plays
  FROM plays WHERE title IS NOT NULL GROUP BY 1, 2
)
SELECT make_timestamptz(w * 1000) AS window_start, title, plays,
       CAST(rank() OVER (PARTITION BY w ORDER BY plays DESC) AS INTEGER) AS rank
FROM counts QUALIFY rank <= 10"""

TITLE_MINUTE_COUNTS_CLOSED_SQL = f"""
WITH {JSON_PLAYS_CTE},
counts AS (SELECT title, epoch_ms(ts) // 60000 * 60000 AS w, count(*) AS plays FROM plays GROUP BY 1, 2)
SELECT title, make_timestamptz(w * 1000) AS window_start, make_timestamptz((w + 60000) * 1000) AS window_end, plays
FROM counts WHERE w + 60000 <= (SELECT max(epoch_ms(ts)) - 60000 FROM plays)"""


def windowed_plays(spark: SparkSession, tables_dir: str, size_ms: int = MINUTE_MS, grace_ms: int | None = None) -> DataFrame:
    """Avro plays with window start, stream time and an ``accepted`` flag."""
    grace = grace_ms_for(size_ms) if grace_ms is None else grace_ms
    plays = with_stream_time(avro_plays(spark, tables_dir).select("topic", "partition", "offset", "record", "title", "ts"))
    return with_window(plays, size_ms).withColumn("accepted", window_accepted(size_ms, grace))


def title_window_counts(spark: SparkSession, tables_dir: str, size_ms: int = MINUTE_MS, grace_ms: int | None = None) -> DataFrame:
    """Final plays per title per window, late plays counted within the grace period."""
    accepted = windowed_plays(spark, tables_dir, size_ms, grace_ms).where("accepted")
    counts = count_by_window(accepted, ["title"], size_ms)
    return with_window_key(counts, "title", size_ms).select("title", "window_start", "window_end", "key", "plays")


def title_window_counts_stream(spark: SparkSession, tables_dir: str, size_ms: int = MINUTE_MS, grace_ms: int | None = None) -> DataFrame:
    """Plays per title per window as a live stream counts them, with one watermark for all partitions.

    Plays arrive in one trigger per UTC day of their partition's stream time.  A trigger's
    watermark is the greatest record time of all earlier triggers less the grace, and plays
    whose window ended by then are dropped.
    """
    grace = grace_ms_for(size_ms) if grace_ms is None else grace_ms
    timed = with_stream_time(avro_plays(spark, tables_dir).select("topic", "partition", "offset", "record", "title", "ts"))
    plays = with_window(timed, size_ms).withColumn("trigger", utc_day("stream_time")).transform(saved)
    earlier = Window.orderBy("trigger").rowsBetween(Window.unboundedPreceding, -1)  # over one row per day
    marks = plays.groupBy("trigger").agg(F.max(epoch_ms("ts")).alias("latest")).select(
        "trigger", (F.max("latest").over(earlier) - F.lit(grace)).alias("watermark"))
    kept = plays.join(marks, "trigger").where(F.col("watermark").isNull() | (F.col("_wstart_ms") + F.lit(size_ms) > F.col("watermark")))
    counts = count_by_window(kept, ["title"], size_ms)
    return with_window_key(counts, "title", size_ms).select("title", "window_start", "window_end", "key", "plays")


def late_plays(spark: SparkSession, tables_dir: str, size_ms: int = MINUTE_MS, grace_ms: int | None = None) -> DataFrame:
    """The plays ``title_window_counts`` drops as too late, with their stream time."""
    late = windowed_plays(spark, tables_dir, size_ms, grace_ms).where(~F.col("accepted"))
    return late.select(
        "partition",
        "offset",
        "record",
        "title",
        "ts",
        "window_start",
        "stream_time",
        (epoch_ms("stream_time") - epoch_ms("ts")).alias("lateness_ms"),
    )


def title_window_changelog(spark: SparkSession, tables_dir: str, size_ms: int = MINUTE_MS, grace_ms: int | None = None) -> DataFrame:
    """One update per accepted play: the running count of its title's window.

    A (title, window) group is bounded by the window length, so a plain window
    partitioned by it stays small even for the top title.
    """
    accepted = windowed_plays(spark, tables_dir, size_ms, grace_ms).where("accepted")
    w = Window.partitionBy("title", "_wstart_ms").orderBy("ts", "partition", "offset", "record")
    return with_window_key(accepted, "title", size_ms).select(
        "partition", "offset", "record", "key", F.row_number().over(w).cast("long").alias("plays")
    )


def title_window_counts_all(spark: SparkSession, tables_dir: str, size_ms: int = MINUTE_MS) -> DataFrame:
    """Batch recount per title per window with no lateness drop (backfills, audits)."""
    counts = count_by_window(avro_plays(spark, tables_dir), ["title"], size_ms)
    return with_window_key(counts, "title", size_ms).select("title", "window_start", "window_end", "key", "plays")


def title_window_counts_no_retries(spark: SparkSession, tables_dir: str, size_ms: int = MINUTE_MS) -> DataFrame:
    """As the recount, after removing producer retries (a record equal to the one before it)."""
    messages = drop_retries(read_table(spark, tables_dir, "play_avro_messages"))
    plays = decoded_rows(decode_messages(messages, "Played"))
    return count_by_window(plays, ["title"], size_ms).select("title", "window_start", "window_end", "plays")


def artist_window_counts(spark: SparkSession, tables_dir: str, size_ms: int = MINUTE_MS) -> DataFrame:
    """Plays per artist per window, no lateness drop."""
    return count_by_window(avro_plays(spark, tables_dir), ["artist"], size_ms).select(
        "artist", "window_start", "window_end", "plays"
    )


def title_minute_counts_closed(
    spark: SparkSession, tables_dir: str, size_ms: int = MINUTE_MS, delay_ms: int = MINUTE_MS
) -> DataFrame:
    """Final per-minute title counts from the JSON topic, each window emitted once
    after the watermark (greatest record time less the delay) passes its end.

    Batch form of the append-mode stream for the whole topic in one trigger:
    the watermark is one scalar, evaluated once as a subquery.  Null titles
    (unparsable values included) form their own group.
    """
    plays = json_plays(spark, tables_dir)
    watermark_ms = plays.select(F.max(epoch_ms("ts")) - F.lit(delay_ms)).scalar()
    counts = count_by_window(plays, ["title"], size_ms)
    return counts.where(F.col("_wstart_ms") + F.lit(size_ms) <= watermark_ms).select(
        "title", "window_start", "window_end", "plays"
    )


def title_minute_counts_processing_time(spark: SparkSession, tables_dir: str, size_ms: int = MINUTE_MS) -> DataFrame:
    """Per-minute title counts on the processing clock: each play is stamped
    with the time it is processed, as a live stream stamps arrival time.

    A replay therefore puts the whole topic in the window(s) of the run time;
    the result depends on when it runs, by design.
    """
    plays = json_plays(spark, tables_dir).withColumn("ts", F.current_timestamp())
    return count_by_window(plays, ["title"], size_ms).select("title", "window_start", "window_end", "plays")


def top_titles_per_window(spark: SparkSession, tables_dir: str, k: int = 10, size_ms: int = HOUR_MS) -> DataFrame:
    """The k most played titles per hour (ties at the boundary kept).

    The rank window is partitioned by hour over per-(hour, title) counts, so
    its groups are bounded by the catalog size, not by play volume.  Null titles
    count 0 and go after counting: a filter before it would parse each message twice.
    """
    hour = json_plays(spark, tables_dir).groupBy("title", window_start_ms("ts", size_ms).alias("_wstart_ms"))
    counts = hour.agg(F.count("title").alias("plays")).where("plays > 0")
    return rank_within(counts, ["_wstart_ms"], "plays", k).select(
        ms_to_ts("_wstart_ms").alias("window_start"), "title", "plays", F.col("rank").cast("int").alias("rank")
    )


def late_play_share_per_hour(spark: SparkSession, tables_dir: str, size_ms: int = MINUTE_MS,
                             grace_ms: int | None = None) -> DataFrame:
    """Per hour of record time: Avro plays, how many the window count drops as
    too late, and their share -- to see whether the grace fits the lateness."""
    judged = windowed_plays(spark, tables_dir, size_ms, grace_ms)
    hour = judged.withColumn("_h", F.unix_millis("ts") - F.pmod(F.unix_millis("ts"), F.lit(HOUR_MS)))
    return (
        hour.groupBy("_h")
        .agg(F.count(F.lit(1)).alias("plays"), F.count_if(~F.col("accepted")).alias("late"))
        .select(ms_to_ts("_h").alias("hour_start"), "plays", "late", (F.col("late") / F.col("plays")).alias("late_share"))
    )
