"""Running aggregates that stay parallel when one group is huge.

A plain ``Window.partitionBy(group).orderBy(...)`` sends a whole group to one
task.  A topic partition, a hot token or a big country can hold a third of all
rows, so these scans work in two levels:

1. split each group into blocks (offset ranges, or time buckets) and scan
   inside each block -- the window is partitioned by (group, block);
2. summarise each block to one row, prefix-scan those few rows per group, and
   join the prefix back on (group, block).

The block summary reuses the shuffle of step 1, and the prefix table has one
row per block, so no task ever sees more than one block of raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmetrics.session import saved

DEFAULT_OFFSET_BLOCK = 100_000


def running_max(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str,
    inclusive: bool = True,
    block_size: int = DEFAULT_OFFSET_BLOCK,
    save_input: bool = False,
) -> DataFrame:
    """Add ``out_col`` = max of ``value_col`` over rows of the same group whose
    ``order_col`` (an integer such as an offset) is <= (``inclusive``) or < the
    row's own.  Rows sharing an order value see each other when inclusive.
    Null when no such row exists.  Group columns must not be null.

    The input is read twice (block summaries and the in-block scan); with
    ``save_input`` it is saved first, for inputs that are costly to recompute
    such as decoded topics; select only the columns needed before.
    """
    g = list(group_cols)
    d = df.withColumn("_blk", F.floor(F.col(order_col) / F.lit(block_size)))
    if save_input:
        d = saved(d)
    w_in = (
        Window.partitionBy(*g, "_blk")
        .orderBy(order_col)
        .rangeBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    blocks = d.groupBy(*g, "_blk").agg(F.max(value_col).alias("_bmax"))
    d = d.withColumn("_in", F.max(value_col).over(w_in))
    w_pre = Window.partitionBy(*g).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select(*g, "_blk", F.max("_bmax").over(w_pre).alias("_pre"))
    return (
        d.join(prefix, [*g, "_blk"], "left")
        .withColumn(out_col, F.greatest(F.col("_in"), F.col("_pre")))
        .drop("_blk", "_in", "_pre")
    )


def running_count(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str | Column],
    bucket: Column,
    out_col: str,
    save_input: bool = False,
) -> DataFrame:
    """Add ``out_col`` = number of rows with the same key at or before each row,
    in ``order_cols`` order (ties must be broken by the caller's columns).

    ``bucket`` must be a coarse, order-compatible function of the first order
    column (for example the hour of the timestamp): rows of an earlier bucket
    always come first.  Each (key, bucket) is scanned on its own and the counts
    of earlier buckets are added from a per-bucket prefix sum.  Key columns must
    not be null (the prefix is joined back by equality).  ``save_input`` as
    for ``running_max``.
    """
    k = list(key_cols)
    d = df.withColumn("_bkt", bucket)
    if save_input:
        d = saved(d)
    w_in = Window.partitionBy(*k, "_bkt").orderBy(*order_cols)
    d = d.withColumn("_in", F.row_number().over(w_in))
    blocks = d.groupBy(*k, "_bkt").agg(F.count(F.lit(1)).alias("_bn"))
    w_pre = Window.partitionBy(*k).orderBy("_bkt").rowsBetween(Window.unboundedPreceding, -1)
    prefix = blocks.select(*k, "_bkt", F.coalesce(F.sum("_bn").over(w_pre), F.lit(0)).alias("_pre"))
    return (
        d.join(prefix, [*k, "_bkt"], "inner")
        .withColumn(out_col, (F.col("_in") + F.col("_pre")).cast("long"))
        .drop("_bkt", "_in", "_pre")
    )
