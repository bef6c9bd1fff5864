"""Reading the service's tables from a folder of parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MESSAGE_TABLES = ("play_json_messages", "play_avro_messages", "customer_avro_messages", "token_messages", "count_messages")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder; columns are pruned and filters pushed at the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
