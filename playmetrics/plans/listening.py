"""How listeners behave over time: listening sessions, titles on the rise, who comes back.

Plays without a customer or a title are left out after counting (a null counts 0).  A
filter on the parsed field would move below the parse, and each message be parsed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmetrics.functions.columns import utc_day, window_start_ms
from playmetrics.operators.counts import rank_within
from playmetrics.sources.json_plays import JSON_PLAYS_CTE, json_plays

LISTENING_SESSIONS_SQL = f"""
WITH {JSON_PLAYS_CTE},
marked AS (
  SELECT customerId, ts, epoch_ms(ts) - lag(epoch_ms(ts)) OVER (PARTITION BY customerId ORDER BY ts) > 1800000 AS opens
  FROM plays WHERE customerId IS NOT NULL
),
numbered AS (
  SELECT customerId, ts, count(*) FILTER (opens) OVER (PARTITION BY customerId ORDER BY ts) AS session FROM marked
)
SELECT customerId, min(ts) AS session_start, max(ts) AS session_end, count(*) AS plays
FROM numbered GROUP BY customerId, session"""

TRENDING_TITLES_SQL = f"""
WITH {JSON_PLAYS_CTE},
daily AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS day, title, count(*) AS plays FROM plays WHERE title IS NOT NULL GROUP BY 1, 2
),
grown AS (
  SELECT d.day, d.title, d.plays, coalesce(b.plays, 0) AS plays_before, d.plays - coalesce(b.plays, 0) AS growth
  FROM daily d LEFT JOIN daily b ON b.title = d.title AND b.day = d.day - 1
  WHERE d.day > (SELECT min(day) FROM daily)
)
SELECT day, title, plays, plays_before, growth, CAST(rank() OVER (PARTITION BY day ORDER BY growth DESC) AS INTEGER) AS rank
FROM grown WHERE growth > 0 QUALIFY rank <= 10"""


def listening_sessions(spark: SparkSession, tables_dir: str, gap_ms: int = 1_800_000) -> DataFrame:
    """Plays of each customer in sessions that end after ``gap_ms`` without a play.

    Plays within one slice of ``gap_ms`` can't be further apart than that, so they are
    added up per slice first.  Only slices are put in order: their number per customer
    depends on the time span, not on how many plays a shared account sends.
    """
    slices = json_plays(spark, tables_dir).groupBy("customerId", window_start_ms("ts", gap_ms).alias("slice")).agg(
        F.min("ts").alias("first"), F.max("ts").alias("last"), F.count("customerId").alias("n")).where("n > 0")
    order = Window.partitionBy("customerId").orderBy("slice")
    pause = F.unix_millis("first") - F.unix_millis(F.lag("last").over(order))
    numbered = slices.withColumn("opens", (pause > gap_ms).cast("int")).withColumn("session", F.coalesce(F.sum("opens").over(order), F.lit(0)))
    return numbered.groupBy("customerId", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("n").alias("plays")).drop("session")


def trending_titles(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The titles whose plays grew most from one UTC day to the next (ties at rank ``k`` kept)."""
    daily = json_plays(spark, tables_dir).groupBy(utc_day("ts").alias("day"), "title").agg(F.count("title").alias("plays")).where("plays > 0")
    order = Window.partitionBy("title").orderBy("day")
    first_day = daily.agg(F.min("day")).scalar()
    grown = (
        daily.withColumn("plays_before", F.when(F.lag("day").over(order) == F.date_sub("day", 1), F.lag("plays").over(order)).otherwise(0))
        .withColumn("growth", F.col("plays") - F.col("plays_before"))
        .where((F.col("growth") > 0) & (F.col("day") > first_day))
    )
    return rank_within(grown, ["day"], "growth", k).select("day", "title", "plays", "plays_before", "growth", F.col("rank").cast("int"))


def listener_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Of the customers who first played on a day, how many played again on each later day.

    A customer's days are gathered as a set, which tasks build before the shuffle: its size
    depends on the time span, not on how much a shared account plays.
    """
    days = json_plays(spark, tables_dir).groupBy("customerId").agg(
        F.collect_set(utc_day("ts")).alias("days"), F.count("customerId").alias("n")).where("n > 0")
    first = days.select(F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    groups = first.groupBy("first_day", F.date_diff("day", "first_day").alias("days_after")).agg(F.count(F.lit(1)).alias("customers"))
    everyone = F.max("customers").over(Window.partitionBy("first_day"))  # the row of day 0 counts all of them
    return groups.withColumn("share", F.col("customers") / everyone)
