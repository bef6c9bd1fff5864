"""Encoding tables as topic messages: JSON, Avro containers and count records."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmetrics.functions import avro_codec
from playmetrics.functions.columns import long_to_be_bytes
from playmetrics.schemas import PLAYED_FIELDS

CODECS = {"Played": avro_codec.PLAYED, "Customer": avro_codec.CUSTOMER, "Text": avro_codec.TEXT}


def play_json(fields: Sequence[str] = PLAYED_FIELDS) -> Column:
    """A play as one JSON object, keys in record order, nulls written as null."""
    return F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})


def _encoder(record: str, fields: Sequence[str]):
    codec = CODECS[record]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = [batch.column(f).to_pylist() for f in fields]
            values = []
            for row in zip(*cols):
                values.append(None if all(v is None for v in row) else codec.encode([row]))
            keep = [batch.column(c) for c in batch.schema.names if c not in fields]
            names = [c for c in batch.schema.names if c not in fields]
            yield pa.RecordBatch.from_arrays([*keep, pa.array(values, type=pa.binary())], names=[*names, "value"])

    return encode


def avro_values(df: DataFrame, record: str, fields: Sequence[str], passthrough: Sequence[str]) -> DataFrame:
    """Add ``value``: one Avro container (null codec) holding the row's record.

    ``fields`` are the record's columns in schema order; ``passthrough`` columns
    are carried along.  A row whose fields are all null gets a null value.
    """
    src = df.select(*passthrough, *fields)
    out = T.StructType([*[src.schema[c] for c in passthrough], T.StructField("value", T.BinaryType())])
    return src.mapInArrow(_encoder(record, list(fields)), out)


def rewrite_avro(messages: DataFrame, record: str, codec: avro_codec.RecordCodec, sources: dict[str, str] | None = None,
                 empty_as_null: Sequence[str] = ()) -> DataFrame:
    """The messages of a topic with their records written under another schema.

    ``sources`` names the old field where it differs from the new one; a new field without
    an old one is null, and so is empty text in the fields ``empty_as_null``.  Values that
    are null or can't be decoded stay as they are.
    """
    old = CODECS[record]
    place = {name: i for i, name in enumerate(old.field_names)}
    fields = [(place.get((sources or {}).get(f, f)), f in empty_as_null) for f in codec.field_names]

    def rewritten(value: bytes | None) -> bytes | None:
        try:
            records = old.decode(value) if value is not None else None
        except avro_codec.AvroDecodeError:
            return value
        return None if records is None else codec.encode(
            [[None if i is None or (blank and r[i] == "") else r[i] for i, blank in fields] for r in records])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([rewritten(v) for v in batch.column("value").to_pylist()], pa.binary())
            yield batch.set_column(batch.schema.get_field_index("value"), "value", values)

    return messages.mapInArrow(run, messages.schema)


def count_record(key: Column, n: Column) -> list[Column]:
    """A count-topic record: key as UTF-8 bytes, count as 8 big-endian bytes."""
    return [key.cast("binary").alias("key"), long_to_be_bytes(n).alias("value")]


def text_count_record(key: Column, n: Column) -> list[Column]:
    """A count-topic record with the count as decimal text."""
    return [key.cast("binary").alias("key"), n.cast("string").alias("value")]
