"""The customer dimension: latest changes, snapshot upkeep and validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmetrics.functions.columns import SCAN_BUCKET_MS
from playmetrics.operators.enrich import latest_by_key
from playmetrics.session import saved
from playmetrics.sources.avro_topics import avro_customer_changes
from playmetrics.sources.snapshot import duplicate_ids, read_snapshot

ORDER = ["ts", "partition", "offset", "record"]

CUSTOMER_SNAPSHOT_SCAN_SQL = "SELECT id, country, name FROM customer_snapshot"

SNAPSHOT_DUPLICATE_IDS_SQL = """
SELECT id, count(*) AS rows, count(DISTINCT (country, name)) AS distinct_rows
FROM customer_snapshot GROUP BY id HAVING count(*) >= 2"""


def latest_customers(changes: DataFrame) -> DataFrame:
    """Last change per exact id text: id, name, country, ts (the change wins whole)."""
    return latest_by_key(changes, ["id"], ORDER, ["name", "country"]).select("id", "name", "country", "ts")


def latest_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer table the play enrichment reads: the last change per id."""
    return latest_customers(avro_customer_changes(spark, tables_dir))


def customers_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose latest change puts them in each country (exact text)."""
    return latest_customer(spark, tables_dir).groupBy("country").agg(F.count(F.lit(1)).alias("customers"))


def numeric_id(id_text) -> F.Column:
    """A change's id text as a base-10 integer after trimming spaces (leading zeros allowed)."""
    t = F.btrim(F.col(id_text), F.lit(" "))
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("long"))


def latest_by_numeric_id(changes: DataFrame) -> DataFrame:
    """Last change per numeric id ('00123' and '123' are one customer): id, country, name, ts."""
    numbered = changes.withColumn("_num", numeric_id("id")).where(F.col("_num").isNotNull())
    latest = latest_by_key(numbered, ["_num"], ORDER, ["country", "name"])
    return latest.select(F.col("_num").alias("id"), "country", "name", "ts")


def snapshot_from_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A snapshot-shaped table (numeric id, country, name) built from the change topic."""
    return latest_by_numeric_id(avro_customer_changes(spark, tables_dir)).select("id", "country", "name")


def merge_snapshot(snapshot: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert: ids with a change take the change's row; other ids keep their distinct
    snapshot rows; ids only in the changes are inserted.  Idempotent."""
    kept = snapshot.join(latest.select("id"), "id", "left_anti").distinct()
    return kept.unionByName(latest.select("id", "country", "name"))


def customer_snapshot_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot after upserting the latest change of every customer."""
    return merge_snapshot(read_snapshot(spark, tables_dir), snapshot_from_updates(spark, tables_dir))


def snapshot_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot countries that differ from the customer's latest change."""
    latest = latest_by_numeric_id(avro_customer_changes(spark, tables_dir))
    snap = read_snapshot(spark, tables_dir).select("id", F.col("country").alias("snapshot_country")).distinct()
    j = snap.join(latest, "id", "inner")
    return j.where(~F.col("snapshot_country").eqNullSafe(F.col("country"))).select(
        "id", "snapshot_country", F.col("country").alias("latest_country"), F.col("ts").alias("latest_ts")
    )


def snapshot_duplicate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot ids that occur more than once and would multiply plays in the static join."""
    return duplicate_ids(read_snapshot(spark, tables_dir))


def customer_snapshot_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot as a static dimension: every row as exported."""
    return read_snapshot(spark, tables_dir)


def country_history(changes: DataFrame, bucket_ms: int = SCAN_BUCKET_MS) -> DataFrame:
    """One interval per stretch of consecutive changes of an id with the same country.

    valid_from = first change of the stretch, valid_to = start of the next
    stretch (null for the last), changes = changes in it.

    Each id is scanned per time bucket: a per-(id, bucket) summary carries the
    previous bucket's last country in, and stretch numbers are in-bucket
    running sums plus a prefix over the buckets, so one id with a huge history
    is still many tasks.
    """
    order = [F.col(c) for c in ORDER]
    d = saved(changes.select("id", "country", *ORDER).withColumn("_b", F.floor(F.unix_millis("ts") / F.lit(bucket_ms))))
    last = d.groupBy("id", "_b").agg(F.max_by(F.struct("country"), F.struct(*order)).alias("_last"))
    carry = last.select(
        "id", "_b", F.lag("_last", 1).over(Window.partitionBy("id").orderBy("_b")).alias("_carry")
    )
    w_in = Window.partitionBy("id", "_b").orderBy(*order)
    prev = F.when(F.row_number().over(w_in) == 1, F.col("_carry")).otherwise(F.lag(F.struct("country"), 1).over(w_in))
    flagged = (
        d.join(carry, ["id", "_b"])
        .withColumn("_prev", prev)
        .withColumn("_new", (F.col("_prev").isNull() | ~F.col("_prev.country").eqNullSafe(F.col("country"))).cast("int"))
        .withColumn("_in", F.sum("_new").over(w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    )
    per_bucket = flagged.groupBy("id", "_b").agg(F.sum("_new").alias("_bn"))
    prefix = per_bucket.select(
        "id", "_b",
        F.coalesce(F.sum("_bn").over(Window.partitionBy("id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_pre"),
    )
    numbered = flagged.join(prefix, ["id", "_b"]).withColumn("_stretch", F.col("_in") + F.col("_pre"))
    stretches = numbered.groupBy("id", "_stretch").agg(
        F.min_by("country", F.struct(*order)).alias("country"),
        F.min("ts").alias("valid_from"),
        F.count(F.lit(1)).alias("changes"),
    )
    nxt = stretches.select("id", (F.col("_stretch") - 1).alias("_stretch"), F.col("valid_from").alias("valid_to"))
    return stretches.join(nxt, ["id", "_stretch"], "left").select("id", "country", "valid_from", "valid_to", "changes")


def customer_country_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country history per customer id from the change topic."""
    return country_history(avro_customer_changes(spark, tables_dir))
