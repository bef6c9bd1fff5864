"""Reading back the count topics written by the counting jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.functions.columns import be_bytes_to_long, decimal_text_to_long, ms_to_ts, utf8_text
from playmetrics.operators.enrich import latest_by_key
from playmetrics.sources.tables import read_table

BINARY_TOPICS = ("counts.by-window", "counts.by-country")
TEXT_TOPICS = ("counts.by-minute-text",)
WINDOW_TOPIC = "counts.by-window"
LAST_MS = 253_402_300_799_999  # end of the year 9999; later bounds fit no timestamp

# The count-record rules as DuckDB SQL over the raw table.
COUNT_RECORDS_CTE = """
unsigned AS (
  SELECT topic, TRY(decode(key)) AS key, value, "offset", partition, "timestamp",
         CASE WHEN topic IN ('counts.by-window', 'counts.by-country') AND octet_length(value) = 8
              THEN CAST(('0x' || hex(value)) AS UBIGINT) END AS u,
         CASE WHEN topic = 'counts.by-minute-text' AND regexp_full_match(TRY(decode(value)), '[0-9]+')
              THEN TRY_CAST(TRY(decode(value)) AS BIGINT) END AS text_count
  FROM count_messages
),
counts AS (
  SELECT topic, key, value, "offset", partition, "timestamp",
         coalesce(CAST(CASE WHEN u > 9223372036854775807 THEN CAST(u AS HUGEINT) - 18446744073709551616
                            ELSE CAST(u AS HUGEINT) END AS BIGINT), text_count) AS count
  FROM unsigned
)"""

COUNT_TOPIC_READBACK_SQL = f"""
WITH {COUNT_RECORDS_CTE}
SELECT topic, key, count, "offset", partition FROM counts"""

WINDOW_KEY_PARSE_SQL = f"""
WITH {COUNT_RECORDS_CTE},
parsed AS (
  SELECT partition, "offset", count, key, regexp_full_match(key, '(?s)(.*)#([0-9]+)_([0-9]+)') AS ok
  FROM counts WHERE topic = 'counts.by-window'
)
SELECT partition, "offset",
       CASE WHEN ok THEN regexp_extract(key, '(?s)^(.*)#([0-9]+)_([0-9]+)$', 1) END AS title,
       CASE WHEN ok THEN make_timestamptz(CAST(regexp_extract(key, '(?s)^(.*)#([0-9]+)_([0-9]+)$', 2) AS BIGINT) * 1000) END
         AS window_start,
       CASE WHEN ok THEN make_timestamptz(CAST(regexp_extract(key, '(?s)^(.*)#([0-9]+)_([0-9]+)$', 3) AS BIGINT) * 1000) END
         AS window_end,
       count
FROM parsed"""

LATEST_COUNT_PER_KEY_SQL = f"""
WITH {COUNT_RECORDS_CTE},
latest AS (
  SELECT * FROM counts WHERE key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY topic, key ORDER BY "timestamp" DESC, partition DESC, "offset" DESC) = 1
)
SELECT topic, key, count, "timestamp" AS ts FROM latest WHERE value IS NOT NULL"""


def decode_counts(messages: DataFrame) -> DataFrame:
    """Records as topic, key (UTF-8), count, offset, partition, timestamp, value_null.

    Binary topics hold an 8-byte big-endian long (anything else is null); the
    text topic holds decimal digits (anything else is null).
    """
    count = (
        F.when(F.col("topic").isin(*BINARY_TOPICS), be_bytes_to_long("value"))
        .when(F.col("topic").isin(*TEXT_TOPICS), decimal_text_to_long(utf8_text("value")))
    )
    return messages.select(
        "topic",
        utf8_text("key").alias("key"),
        count.alias("count"),
        "offset",
        "partition",
        "timestamp",
        F.col("value").isNull().alias("value_null"),
    )


def count_topic_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every count-topic record from the start: topic, key, count, offset, partition."""
    return decode_counts(read_table(spark, tables_dir, "count_messages")).select("topic", "key", "count", "offset", "partition")


def window_key_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Window count keys ``title#start_end`` split back into title and bounds.

    The last '#' separates the title (which may hold '#' and '_') from a suffix
    of digits '_' digits; keys that do not fit give null title and bounds.
    """
    msgs = read_table(spark, tables_dir, "count_messages").where(F.col("topic") == WINDOW_TOPIC)
    d = decode_counts(msgs)
    pattern = r"(?s)^(.*)#([0-9]+)_([0-9]+)\z"
    ok = F.col("key").rlike(pattern)
    start = F.regexp_extract("key", pattern, 2).try_cast("long")
    end = F.regexp_extract("key", pattern, 3).try_cast("long")
    fits = ok & (start <= LAST_MS) & (end <= LAST_MS)
    return d.select(
        "partition",
        "offset",
        F.when(fits, F.regexp_extract("key", pattern, 1)).alias("title"),
        F.when(fits, ms_to_ts(start)).alias("window_start"),
        F.when(fits, ms_to_ts(end)).alias("window_end"),
        "count",
    )


def latest_count_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a compacted count topic keeps: the newest record per (topic, key);
    a null value deletes the key."""
    d = decode_counts(read_table(spark, tables_dir, "count_messages")).where(F.col("key").isNotNull())
    latest = latest_by_key(d, ["topic", "key"], ["timestamp", "partition", "offset"], ["count", "value_null"])
    return latest.where(~F.col("value_null")).select("topic", "key", "count", F.col("timestamp").alias("ts"))
