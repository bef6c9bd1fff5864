"""Plays per country: from the customer snapshot, or from the change topic.

Snapshot rule: a play matches every snapshot row whose numeric id equals its
``customerId`` read as a base-10 integer (spaces trimmed, sign and leading
zeros allowed); repeated snapshot rows each match; a miss or a null country is
``unknown``.  Counting queries aggregate plays per numeric id *before* the
join, so the join sees one row per customer instead of one per play and a
shared account cannot skew it.

Change-stream rule: a play takes the latest customer change whose id text
equals its ``customerId`` exactly and whose time is at or before the play's
(``enrich_as_of``); otherwise its country is ``unknown``.  A later change
never revises an earlier play.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.functions.columns import HOUR_MS, SECOND_MS, customer_number, utc_day
from playmetrics.operators.counts import count_by, count_by_window, rank_within
from playmetrics.operators.enrich import SLICE_MS, enrich_as_of, enrich_static
from playmetrics.operators.scans import running_count
from playmetrics.schemas import UNKNOWN
from playmetrics.session import saved
from playmetrics.sources.avro_topics import avro_customer_changes, avro_plays
from playmetrics.sources.json_plays import JSON_PLAYS_CTE, json_plays
from playmetrics.sources.snapshot import parse_snapshot_lines, read_snapshot
from playmetrics.sources.tables import read_table

ORDER = ["ts", "partition", "offset", "record"]

# The snapshot rule as DuckDB SQL over the raw tables: every (play, matching
# snapshot row) pair, and a null-country row for each play with no match.
SNAPSHOT_PAIRS_CTE = f"""{JSON_PLAYS_CTE},
pairs AS (
  SELECT p.*, s.id, s.country, s.name
  FROM plays p LEFT JOIN customer_snapshot s ON s.id = p.customer_number
)"""

COUNTRY_COUNTS_SNAPSHOT_SQL = f"""
WITH {SNAPSHOT_PAIRS_CTE}
SELECT coalesce(country, 'unknown') AS country, count(*) AS plays FROM pairs GROUP BY 1"""

COUNTRY_COUNTS_SNAPSHOT_JSON_SQL = f"""
WITH {JSON_PLAYS_CTE},
customers AS (
  SELECT CASE WHEN json_type(line, '$.id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(line, '$.id') AS BIGINT) END AS id,
         CASE WHEN json_type(line, '$.country') = 'VARCHAR' THEN json_extract_string(line, '$.country') END AS country
  FROM (SELECT CASE WHEN json_valid(line) THEN line END AS line FROM customer_snapshot_lines)
)
SELECT coalesce(country, 'unknown') AS country, count(*) AS plays
FROM plays p LEFT JOIN customers c ON c.id = p.customer_number GROUP BY 1"""

COUNTRY_TITLE_COUNTS_SNAPSHOT_SQL = f"""
WITH {SNAPSHOT_PAIRS_CTE}
SELECT coalesce(country, 'unknown') AS country, coalesce(title, 'unknown') AS title, count(*) AS plays
FROM pairs GROUP BY 1, 2"""

DAILY_COUNTRY_COUNTS_SQL = f"""
WITH {SNAPSHOT_PAIRS_CTE}
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, coalesce(country, 'unknown') AS country, count(*) AS plays
FROM pairs GROUP BY 1, 2"""

TOP_TITLES_PER_COUNTRY_SQL = f"""
WITH {SNAPSHOT_PAIRS_CTE},
counts AS (
  SELECT coalesce(country, 'unknown') AS country, coalesce(title, 'unknown') AS title, count(*) AS plays
  FROM pairs GROUP BY 1, 2
)
SELECT country, title, plays, CAST(rank() OVER (PARTITION BY country ORDER BY plays DESC) AS INTEGER) AS rank
FROM counts QUALIFY rank <= 10"""

UNMATCHED_CUSTOMER_IDS_SQL = f"""
WITH {JSON_PLAYS_CTE}
SELECT customerId, count(*) AS plays FROM plays p
WHERE NOT EXISTS (SELECT 1 FROM customer_snapshot s WHERE s.id = p.customer_number)
GROUP BY 1"""

ENRICH_STATIC_SQL = f"""
WITH {SNAPSHOT_PAIRS_CTE}
SELECT partition, "offset", sequence, coalesce(customerId, 'unknown') AS customerId,
       coalesce(title, 'unknown') AS title, coalesce(artist, 'unknown') AS artist,
       coalesce(album, 'unknown') AS album, ts, id, coalesce(country, 'unknown') AS country,
       coalesce(name, 'unknown') AS name
FROM pairs"""


# ------------------------------------------------------------ snapshot rule


def _snapshot_counts(spark: SparkSession, tables_dir: str, play_cols: list, snapshot: DataFrame | None = None,
                     plays: DataFrame | None = None) -> DataFrame:
    """Plays per (``play_cols``..., country) under the snapshot rule.

    Plays are first counted per (numeric id, play_cols); only those partial
    counts meet the snapshot.
    """
    plays = (plays or json_plays(spark, tables_dir)).withColumn("_id", customer_number("customerId"))
    partial = plays.groupBy("_id", *play_cols).agg(F.count(F.lit(1)).alias("_n"))
    snap = (snapshot or read_snapshot(spark, tables_dir)).select("id", "country")
    joined = partial.join(snap, partial["_id"] == snap["id"], "left")
    return joined.withColumn("country", F.coalesce("country", F.lit(UNKNOWN)))


def country_counts_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time plays per country, JSON plays joined to the snapshot."""
    return _snapshot_counts(spark, tables_dir, []).groupBy("country").agg(F.sum("_n").alias("plays"))


def country_counts_snapshot_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same with the customers of the JSON-lines export that ships beside the job."""
    customers = parse_snapshot_lines(read_table(spark, tables_dir, "customer_snapshot_lines"))
    return _snapshot_counts(spark, tables_dir, [], customers).groupBy("country").agg(F.sum("_n").alias("plays"))


def country_title_counts_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song popularity within each country (snapshot rule); null titles become unknown."""
    c = _snapshot_counts(spark, tables_dir, ["title"]).withColumn("title", F.coalesce("title", F.lit(UNKNOWN)))
    return c.groupBy("country", "title").agg(F.sum("_n").alias("plays"))


def daily_country_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays per UTC day and country (snapshot rule)."""
    plays_day = utc_day("ts").alias("day")
    plays = json_plays(spark, tables_dir).withColumn("_id", customer_number("customerId"))
    partial = plays.groupBy("_id", plays_day).agg(F.count(F.lit(1)).alias("_n"))
    snap = read_snapshot(spark, tables_dir).select("id", "country")
    joined = partial.join(snap, partial["_id"] == snap["id"], "left")
    return (
        joined.withColumn("country", F.coalesce("country", F.lit(UNKNOWN)))
        .groupBy("day", "country")
        .agg(F.sum("_n").alias("plays"))
    )


def top_titles_per_country(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k most played titles per country (ties at the boundary kept)."""
    counts = country_title_counts_snapshot(spark, tables_dir)
    return rank_within(counts, ["country"], "plays", k).select("country", "title", "plays", F.col("rank").cast("int"))


def unmatched_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """customerId texts of JSON plays that match no snapshot row, with their play counts."""
    per_text = count_by(json_plays(spark, tables_dir), ["customerId"], "plays").withColumn("_id", customer_number("customerId"))
    ids = read_snapshot(spark, tables_dir).select("id").distinct()
    return per_text.join(ids, per_text["_id"] == ids["id"], "left_anti").select("customerId", "plays")


def enrich_static_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every JSON play with its matching snapshot row(s); every null string becomes unknown.

    Row-level output, so plays cannot be counted before the join.
    """
    plays = json_plays(spark, tables_dir)
    snap = read_snapshot(spark, tables_dir)
    joined = enrich_static(plays, customer_number("customerId"), snap)
    strings = ["customerId", "title", "artist", "album", "country", "name"]
    return joined.select(
        "partition", "offset", "sequence", "customerId", "title", "artist", "album", "ts", "id", "country", "name"
    ).na.fill(UNKNOWN, subset=strings)


# ------------------------------------------------------- change-stream rule


def _temporal(plays: DataFrame, changes: DataFrame, how: str, slice_ms: int) -> DataFrame:
    return enrich_as_of(plays, changes, "customerId", "id", "ts", ORDER, ["id", "name", "country"], how=how, slice_ms=slice_ms)


def temporal_plays(spark: SparkSession, tables_dir: str, how: str = "left", slice_ms: int = SLICE_MS,
                   columns: tuple[str, ...] = ()) -> DataFrame:
    """Avro plays, each with ``change`` = the customer change known at its time, and the play ``columns`` asked for."""
    plays = avro_plays(spark, tables_dir).select("customerId", *ORDER, *columns)
    changes = avro_customer_changes(spark, tables_dir)
    return _temporal(plays, changes, how, slice_ms).withColumn(
        "country", F.coalesce(F.col("change.country"), F.lit(UNKNOWN))
    )


def enrich_temporal_left(spark: SparkSession, tables_dir: str, slice_ms: int = SLICE_MS) -> DataFrame:
    """Every Avro play with the customer known at its time; unknown on a miss."""
    e = temporal_plays(spark, tables_dir, "left", slice_ms, ("title", "artist"))
    return e.select(
        "partition",
        "offset",
        "record",
        F.coalesce(F.col("change.id"), F.col("customerId")).alias("customerId"),
        "country",
        "title",
        "artist",
        F.coalesce(F.col("change.name"), F.lit(UNKNOWN)).alias("customerName"),
    )


def enrich_temporal_inner(spark: SparkSession, tables_dir: str, slice_ms: int = SLICE_MS) -> DataFrame:
    """As the left form, but plays with no customer known at their time are dropped."""
    e = temporal_plays(spark, tables_dir, "inner", slice_ms, ("title", "artist"))
    return e.select(
        "partition", "offset", "record", F.col("change.id").alias("customerId"), "country", "title", "artist",
        F.col("change.name").alias("customerName"),
    )


def country_counts_latest_customer(spark: SparkSession, tables_dir: str, slice_ms: int = SLICE_MS) -> DataFrame:
    """Plays per country, each play attributed to the customer known at its time."""
    return count_by(temporal_plays(spark, tables_dir, "left", slice_ms), ["country"])


def country_counts_known_customers(spark: SparkSession, tables_dir: str, slice_ms: int = SLICE_MS) -> DataFrame:
    """As above, but plays whose customer is not yet known are dropped for good."""
    return count_by(temporal_plays(spark, tables_dir, "inner", slice_ms), ["country"])


def country_title_counts_latest_customer(spark: SparkSession, tables_dir: str, slice_ms: int = SLICE_MS) -> DataFrame:
    """Song popularity within each country under the change-stream rule."""
    return count_by(temporal_plays(spark, tables_dir, "left", slice_ms, ("title",)), ["country", "title"])


def title_window_counts_by_country(
    spark: SparkSession, tables_dir: str, size_ms: int = HOUR_MS, slice_ms: int = SLICE_MS
) -> DataFrame:
    """Plays per country, title and event-time window (change-stream rule, no lateness drop)."""
    e = temporal_plays(spark, tables_dir, "left", slice_ms, ("title",))
    return count_by_window(e, ["country", "title"], size_ms).select("country", "title", "window_start", "window_end", "plays")


def country_counts_changelog(
    spark: SparkSession, tables_dir: str, slice_ms: int = SLICE_MS, scan_bucket_ms: int = SECOND_MS
) -> DataFrame:
    """One update per play: the running count of its country, plays ordered by
    (ts, partition, offset, record).  Countries are scanned per second
    and the seconds' counts prefix-summed, so a big country is not one task."""
    e = temporal_plays(spark, tables_dir, "left", slice_ms).select(*ORDER, "country")
    bucket = F.floor(F.unix_millis("ts") / F.lit(scan_bucket_ms))
    return running_count(e, ["country"], ORDER, bucket, "plays", save_input=True).select(
        "partition", "offset", "record", "country", "plays"
    )


def unknown_play_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plays counted as unknown whose customer became known only later, with the customer
    as first described.

    A play is one of these exactly if its customer's first change came after it, so the
    changes are cut down to one row per customer before the plays are joined.
    """
    first = avro_customer_changes(spark, tables_dir).groupBy("id").agg(F.min_by(
        F.struct("country", F.col("name").alias("customerName"), F.col("ts").alias("known_at")), F.struct(*ORDER)).alias("first"))
    plays = avro_plays(spark, tables_dir).select("partition", "offset", "record", "customerId", "title", "artist", "ts")
    later = (F.col("customerId") == F.col("id")) & (F.col("ts") < F.col("first.known_at"))
    return plays.join(first, later).drop("ts", "id").select("*", "first.*").drop("first")


def country_counts_corrected(spark: SparkSession, tables_dir: str, slice_ms: int = SLICE_MS) -> DataFrame:
    """Plays per country, with plays of customers who became known later moved out of unknown."""
    counts = country_counts_latest_customer(spark, tables_dir, slice_ms)
    moved = count_by(unknown_play_corrections(spark, tables_dir), ["country"]).transform(saved)
    left = moved.agg(F.lit(UNKNOWN).alias("country"), (-F.coalesce(F.sum("plays"), F.lit(0))).alias("plays"))
    return counts.unionByName(moved).unionByName(left).groupBy("country").agg(F.sum("plays").alias("plays")).where("plays > 0")


def country_counts_reconcile(spark: SparkSession, tables_dir: str, slice_ms: int = SLICE_MS) -> DataFrame:
    """Per country, the snapshot-rule and change-stream-rule counts of the same JSON plays."""
    plays = saved(json_plays(spark, tables_dir).withColumn("record", F.lit(0)).select("customerId", *ORDER))
    static = _snapshot_counts(spark, tables_dir, [], plays=plays).groupBy("country").agg(F.sum("_n").alias("static_plays"))
    changes = avro_customer_changes(spark, tables_dir)
    temporal = (
        _temporal(plays, changes, "left", slice_ms)
        .withColumn("country", F.coalesce(F.col("change.country"), F.lit(UNKNOWN)))
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("temporal_plays"))
    )
    both = static.join(temporal, "country", "full")
    return both.select(
        "country",
        F.coalesce("static_plays", F.lit(0)).cast("long").alias("static_plays"),
        F.coalesce("temporal_plays", F.lit(0)).cast("long").alias("temporal_plays"),
    ).withColumn("diff", F.col("static_plays") - F.col("temporal_plays"))


def enrichment_match_rates(spark: SparkSession, tables_dir: str, slice_ms: int = SLICE_MS) -> DataFrame:
    """Per UTC day and rule, how many plays find their customer.

    rule 'snapshot': JSON plays whose numeric id has a snapshot row (counted
    once per play, however many rows match); rule 'change_stream': Avro plays
    with a customer change at or before their time.  Watches the unknown
    bucket of the country counts over time.
    """
    plays = json_plays(spark, tables_dir).withColumn("_id", customer_number("customerId"))
    per_id_day = plays.groupBy("_id", utc_day("ts").alias("day")).agg(F.count(F.lit(1)).alias("_n"))
    ids = read_snapshot(spark, tables_dir).select(F.col("id").alias("_sid")).distinct()
    snap = (
        per_id_day.join(ids, per_id_day["_id"] == ids["_sid"], "left")
        .groupBy("day")
        .agg(F.sum("_n").alias("plays"), F.sum(F.when(F.col("_sid").isNotNull(), F.col("_n")).otherwise(0)).alias("matched"))
        .withColumn("rule", F.lit("snapshot"))
    )
    temporal = (
        temporal_plays(spark, tables_dir, "left", slice_ms)
        .groupBy(utc_day("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("plays"), F.count("change").alias("matched"))
        .withColumn("rule", F.lit("change_stream"))
    )
    both = snap.unionByName(temporal)
    return both.select(
        "day", "rule", F.col("plays").cast("long"), F.col("matched").cast("long"),
        (F.col("plays") - F.col("matched")).cast("long").alias("unknown"),
    )
