"""Producer-retry detection: a record equal to the one just before it.

A retry repeats the key, value and timestamp of the record at ``offset - 1``
of the same topic partition.  Comparing neighbours needs the previous record
next to each record.  Rather than a self-join (two shuffles of the payloads)
or a window over a whole partition (one task per partition), each record is
placed in its offset block, and the last record of a block is also copied into
the next block; a ``lag`` inside (topic, partition, block) then sees every
neighbour with one shuffle and about 1/block extra rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.operators.scans import running_max

DEFAULT_BLOCK = 100_000


def mark_retries(messages: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add boolean ``is_retry`` to a message table (key, value, topic, partition, offset, timestamp)."""
    own = F.floor(F.col("offset") / F.lit(block_size))
    # the record that ends a block also serves as predecessor of the next block's first
    ends = F.pmod(F.col("offset") + 1, F.lit(block_size)) == 0
    both = messages.withColumn("_blk", F.explode(F.when(ends, F.array(own, own + 1)).otherwise(F.array(own)))).withColumn("_copy", F.col("_blk") != own)
    w = Window.partitionBy("topic", "partition", "_blk").orderBy("offset", F.col("_copy").desc())

    def prev(c: str):
        return F.lag(c, 1).over(w)

    same = (
        (prev("offset") == F.col("offset") - 1)
        & prev("key").eqNullSafe(F.col("key"))
        & prev("value").eqNullSafe(F.col("value"))
        & prev("timestamp").eqNullSafe(F.col("timestamp"))
    )
    return (
        both.withColumn("is_retry", F.coalesce(same, F.lit(False)))
        .where(~F.col("_copy"))
        .drop("_blk", "_copy")
    )


def drop_retries(messages: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """The message table without producer retries (each sent record once)."""
    return mark_retries(messages, block_size).where(~F.col("is_retry")).drop("is_retry")


def retry_runs(messages: DataFrame, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Retry records with ``first_offset``, the offset where their run of equal records starts."""
    marked = mark_retries(messages.select("key", "value", "topic", "partition", "offset", "timestamp"), block_size)
    marked = marked.withColumn("_start", F.when(~F.col("is_retry"), F.col("offset")))
    runs = running_max(marked.drop("key", "value"), ["topic", "partition"], "offset", "_start", "first_offset", True, block_size,
                       save_input=True)
    return runs.where("is_retry").select("topic", "partition", "offset", "first_offset")
