"""Decoding Avro topics into typed tables, with a quarantine for bad payloads.

Every message value is one Avro object container.  The decode runs in
``mapInArrow`` tasks: Spark partitions the messages, each task walks its Arrow
batches and emits one row per record (a container may hold several) or one
reject row per null or undecodable message.  The typed table and the
quarantine are two filters over that one output.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmetrics.functions import avro_codec
from playmetrics.sources.tables import read_table

REASON_NULL = "null"
REASON_MALFORMED = "malformed"

# Record type per topic table, with the Spark type of each field.
RECORDS = {
    "Played": (avro_codec.PLAYED, [("sequence", T.IntegerType()), ("customerId", T.StringType()),
                                   ("title", T.StringType()), ("artist", T.StringType()), ("album", T.StringType())]),
    "PlayedByAny": (avro_codec.PLAYED_BY_ANY, [("sequence", T.LongType()), *[(f, T.StringType()) for f in ("customerId", "title", "artist", "album")]]),
    "Customer": (avro_codec.CUSTOMER, [("name", T.StringType()), ("id", T.StringType()), ("country", T.StringType())]),
    "Text": (avro_codec.TEXT, [("elem", T.ArrayType(T.StringType()))]),
}

TOPIC_RECORDS = {"play_avro_messages": "Played", "customer_avro_messages": "Customer", "token_messages": "Text"}


def _arrow_type(dt: T.DataType) -> pa.DataType:
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.LongType):
        return pa.int64()
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    raise TypeError(dt)


def decoded_schema(record: str) -> T.StructType:
    _, fields = RECORDS[record]
    return T.StructType(
        [
            T.StructField("topic", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("ts", T.TimestampType()),
            T.StructField("record", T.IntegerType()),
            *[T.StructField(n, t) for n, t in fields],
            T.StructField("reason", T.StringType()),
            T.StructField("detail", T.StringType()),
            T.StructField("raw", T.BinaryType()),
        ]
    )


def _decoder(record: str, fail_fast: bool = False):
    codec, fields = RECORDS[record]
    ftypes = [_arrow_type(t) for _, t in fields]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("value").to_pylist()
            src, rec_idx, reasons, details, raws = [], [], [], [], []
            cols: list[list] = [[] for _ in fields]
            for i, v in enumerate(values):
                if v is None:
                    src.append(i)
                    rec_idx.append(None)
                    reasons.append(REASON_NULL)
                    details.append("null value")
                    raws.append(None)
                    for c in cols:
                        c.append(None)
                    continue
                try:
                    rows = codec.decode(v)
                except avro_codec.AvroDecodeError as exc:
                    if fail_fast:
                        off = batch.column("offset")[i].as_py()
                        part = batch.column("partition")[i].as_py()
                        raise avro_codec.AvroDecodeError(f"partition {part} offset {off}: {exc}") from exc
                    src.append(i)
                    rec_idx.append(None)
                    reasons.append(REASON_MALFORMED)
                    details.append(str(exc))
                    raws.append(v)
                    for c in cols:
                        c.append(None)
                    continue
                for j, row in enumerate(rows):
                    src.append(i)
                    rec_idx.append(j)
                    reasons.append(None)
                    details.append(None)
                    raws.append(None)
                    for c, x in zip(cols, row):
                        c.append(x)
            take = pa.array(src, type=pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("topic").take(take),
                    batch.column("partition").take(take),
                    batch.column("offset").take(take),
                    batch.column("timestamp").take(take),
                    pa.array(rec_idx, type=pa.int32()),
                    *[pa.array(c, type=t) for c, t in zip(cols, ftypes)],
                    pa.array(reasons, type=pa.string()),
                    pa.array(details, type=pa.string()),
                    pa.array(raws, type=pa.binary()),
                ],
                names=decoded_schema(record).fieldNames(),
            )

    return decode


def decode_messages(messages: DataFrame, record: str, fail_fast: bool = False, partitions: int | None = None) -> DataFrame:
    """Decode a message DataFrame whose values are containers of ``record``.

    Output columns: topic, partition, offset, ts, record (0-based index in the
    container), the record's fields, then reason/detail/raw, which are null on
    decoded rows and describe the message on reject rows.  With ``fail_fast``
    the job fails on the first undecodable (non-null) value instead.  Every split
    of the scan is one task; ``partitions`` deals the messages anew, for a topic kept
    in fewer, larger splits than there are cores.
    """
    cols = messages.select("value", "topic", "partition", "offset", "timestamp")
    cols = cols.repartition(partitions) if partitions else cols
    return cols.mapInArrow(_decoder(record, fail_fast), decoded_schema(record))


def decoded_rows(decoded: DataFrame) -> DataFrame:
    """The typed table: decoded records only."""
    return decoded.where(F.col("reason").isNull()).drop("reason", "detail", "raw")


def rejected_rows(decoded: DataFrame) -> DataFrame:
    """The quarantine: one row per null or undecodable message, raw value kept."""
    return decoded.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "ts", "reason", "detail", "raw")


def read_decoded(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    return decode_messages(read_table(spark, tables_dir, table), TOPIC_RECORDS[table])


def avro_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded plays: topic, partition, offset, ts, record, sequence, customerId, title, artist, album."""
    return decoded_rows(read_decoded(spark, tables_dir, "play_avro_messages"))


def avro_customer_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded customer changes: topic, partition, offset, ts, record, name, id, country."""
    return decoded_rows(read_decoded(spark, tables_dir, "customer_avro_messages"))


def avro_token_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded token lists: topic, partition, offset, ts, record, elem."""
    return decoded_rows(read_decoded(spark, tables_dir, "token_messages"))


# -------------------------------------------------------------- schema census


def _schema_reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch.column("value").to_pylist()
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("topic"),
                batch.column("timestamp"),
                pa.array([None if v is None else avro_codec.writer_schema(v) for v in values], type=pa.string()),
            ],
            names=["topic", "timestamp", "schema"],
        )


def writer_schemas(messages: DataFrame) -> DataFrame:
    """Per message: topic, timestamp and the embedded writer schema text (null if unreadable)."""
    out = T.StructType(
        [T.StructField("topic", T.StringType()), T.StructField("timestamp", T.TimestampType()), T.StructField("schema", T.StringType())]
    )
    return messages.select("value", "topic", "timestamp").mapInArrow(_schema_reader, out)
