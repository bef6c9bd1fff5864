"""Turning the JSON play topic into a typed play table.

The value is read as UTF-8 JSON and must be exactly one object.  Field names match
exactly (``Title`` does not fill ``title``), extra fields are ignored, a wrongly typed
field (``sequence`` given as text) is null on its own, and anything that is not a JSON
object gives all fields null.  No row is dropped, so a failed parse still counts as a play.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.functions.columns import utf8_text
from playmetrics.schemas import PLAYED_FIELDS
from playmetrics.sources.tables import read_table

END = "end of record"
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object(text: Column, names: Sequence[str]) -> Column:
    """The fields ``names`` of a text that is one JSON object, as variants; null for any other text.

    Spark's parser stops after the first value and overlooks what follows.  Inside an
    array that ends in a mark, anything more than one value shows.
    """
    fields = ",".join(f"`{name}` variant" for name in [*names, END])
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{END}":true}}]')), f"array<struct<{fields}>>", STRICT_JSON)
    return F.when((F.size(parsed) == 2) & parsed[1][END].isNotNull(), parsed[0])


def text_field(fields: Column, name: str) -> Column:
    """A field of ``json_object`` that holds a string; null if missing or of another type."""
    return F.when(F.schema_of_variant(fields[name]) == "STRING", F.try_variant_get(fields[name], "$", "string"))


def integer_field(fields: Column, name: str, kind: str = "int") -> Column:
    """The same for a field that holds an integer within the range of ``kind``."""
    return F.when(F.schema_of_variant(fields[name]) == "BIGINT", F.try_variant_get(fields[name], "$", kind))


def typed_fields(fields: Column) -> dict[str, Column]:
    """The five play fields.  ``fields`` should be a column of an earlier projection, so
    that each value is parsed once however many fields are read."""
    return {f: (integer_field if f == "sequence" else text_field)(fields, f) for f in PLAYED_FIELDS}


def parse_plays(messages: DataFrame, with_envelope: bool = False) -> DataFrame:
    """Typed plays: sequence, customerId, title, artist, album, ts, partition, offset.

    ``with_envelope`` adds topic, key and a ``parsed`` flag (value was a JSON object).
    """
    rest = ["ts", "partition", "offset"] + (["topic", "key"] if with_envelope else [])
    objects = messages.withColumnRenamed("timestamp", "ts").select(json_object(utf8_text("value"), PLAYED_FIELDS).alias("_fields"), *rest)
    parsed = [F.col("_fields").isNotNull().alias("parsed")] if with_envelope else []
    return objects.select(*[c.alias(f) for f, c in typed_fields(F.col("_fields")).items()], *rest, *parsed)


def json_plays(spark: SparkSession, tables_dir: str, with_envelope: bool = False) -> DataFrame:
    return parse_plays(read_table(spark, tables_dir, "play_json_messages"), with_envelope)


# The JSON play rules as DuckDB SQL over the raw table (a CTE list ending in
# ``plays``), used as an independent statement of what parse_plays computes.
JSON_PLAYS_CTE = """
json_text AS (
  SELECT partition, "offset", "timestamp" AS ts, TRY(decode(value)) AS s FROM play_json_messages
),
json_objects AS (
  SELECT partition, "offset", ts, CASE WHEN json_valid(s) AND json_type(s) = 'OBJECT' THEN s END AS o FROM json_text
),
plays AS (
  SELECT
    CASE WHEN json_type(o, '$.sequence') IN ('UBIGINT', 'BIGINT')
         THEN TRY_CAST(json_extract_string(o, '$.sequence') AS INTEGER) END AS sequence,
    CASE WHEN json_type(o, '$.customerId') = 'VARCHAR' THEN json_extract_string(o, '$.customerId') END AS customerId,
    CASE WHEN json_type(o, '$.title') = 'VARCHAR' THEN json_extract_string(o, '$.title') END AS title,
    CASE WHEN json_type(o, '$.artist') = 'VARCHAR' THEN json_extract_string(o, '$.artist') END AS artist,
    CASE WHEN json_type(o, '$.album') = 'VARCHAR' THEN json_extract_string(o, '$.album') END AS album,
    ts, partition, "offset",
    CASE WHEN regexp_full_match(trim(json_extract_string(o, '$.customerId'), ' '), '[+-]?[0-9]+')
              AND json_type(o, '$.customerId') = 'VARCHAR'
         THEN TRY_CAST(trim(json_extract_string(o, '$.customerId'), ' ') AS BIGINT) END AS customer_number
  FROM json_objects
)"""

JSON_PLAY_INGEST_SQL = f"""
WITH {JSON_PLAYS_CTE}
SELECT sequence, customerId, title, artist, album, ts, partition, "offset" FROM plays"""
