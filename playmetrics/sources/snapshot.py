"""The customer snapshot: a database export used as a static dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.schemas import SNAPSHOT
from playmetrics.sources.json_plays import integer_field, json_object, text_field
from playmetrics.sources.tables import read_table


def read_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """id, country, name exactly as exported (repeats and nulls kept)."""
    return read_table(spark, tables_dir, "customer_snapshot").select(*[F.col(f.name).cast(f.dataType) for f in SNAPSHOT.fields])


def read_snapshot_json(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """A snapshot exported as JSON lines, read as ``parse_snapshot_lines`` says; with
    ``infer``, Spark's own JSON reader guesses the types instead."""
    if infer:
        return spark.read.json(path).select("id", "country", "name")
    return parse_snapshot_lines(spark.read.text(path).withColumnRenamed("value", "line"))


def parse_snapshot_lines(lines: DataFrame) -> DataFrame:
    """id, country and name from exported lines (column ``line``), one JSON object each.

    A line that is no object with an integer id is no customer.
    """
    parsed = lines.select(json_object(F.col("line"), SNAPSHOT.fieldNames()).alias("_fields"))
    fields = F.col("_fields")
    return parsed.select(
        integer_field(fields, "id", "long").alias("id"), text_field(fields, "country").alias("country"),
        text_field(fields, "name").alias("name")).where("id is not null")


def duplicate_ids(snapshot: DataFrame) -> DataFrame:
    """Ids on two or more rows: rows, and distinct (country, name) pairs among them.

    Counted in two aggregations (per row value, then per id), so no id's rows
    are ever collected together.
    """
    per_value = snapshot.groupBy("id", "country", "name").agg(F.count(F.lit(1)).alias("_n"))
    return (
        per_value.groupBy("id")
        .agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("rows") >= 2)
        .select("id", F.col("rows").cast("long"), F.col("distinct_rows").cast("long"))
    )


def repeated_id_count(snapshot: DataFrame) -> int:
    """Validation metric: how many ids occur more than once."""
    return duplicate_ids(snapshot).count()
