"""Record and envelope schemas shared by every job."""

from pyspark.sql import types as T

# A topic record as a consumer sees it.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# A play as the producers write it.
PLAYED = T.StructType(
    [
        T.StructField("sequence", T.IntegerType()),
        T.StructField("customerId", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("album", T.StringType()),
    ]
)
PLAYED_FIELDS = [f.name for f in PLAYED.fields]

# A customer change event.
CUSTOMER = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)

# A lyric line typed by a listener, as a token list.
TEXT = T.StructType([T.StructField("elem", T.ArrayType(T.StringType()))])

# The database export of customers.
SNAPSHOT = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("name", T.StringType()),
    ]
)

UNKNOWN = "unknown"
