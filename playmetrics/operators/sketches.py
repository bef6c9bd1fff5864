"""Bounded-memory summaries: distinct counts, count-min cells, heavy hitters.

* Distinct counts use Spark's theta sketch aggregate (exact up to the nominal
  entries, then a relative standard error of about 1/sqrt(2^lg)).
* The count-min sketch is kept as a table of cells (window, row, column,
  count): every play adds one to ``depth`` cells chosen by seeded hashes of
  its key, and a key's estimate is the smallest of its cells.  Memory per
  window is ``depth x width`` whatever the number of distinct keys; the
  estimate never undercounts and overcounts by more than ``eps x N`` with
  probability at most ``delta``.
* Heavy hitters use Misra-Gries summaries: each task keeps at most ``k``
  counters over its Arrow batches; summing the task summaries keeps the
  guarantee ``true - N/(k+1) <= estimate <= true``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmetrics.session import saved


def approx_distinct(col: str | Column, lg_nominal_entries: int = 12) -> Column:
    """Approximate count of distinct non-null values (theta sketch)."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(col, lg_nominal_entries))


def count_min_shape(eps: float, delta: float) -> tuple[int, int]:
    """(depth, width) for error ``eps x N`` with failure probability ``delta``."""
    return max(1, math.ceil(math.log(1 / delta))), math.ceil(math.e / eps)


def count_min_estimates(
    df: DataFrame, group_cols: Sequence[str], key_col: str, eps: float = 0.001, delta: float = 0.01
) -> DataFrame:
    """Estimated rows per (group, key) from a count-min sketch per group.

    Returns group columns, ``key_col`` and ``estimate`` for every (group, key)
    present.  The sketch cells are aggregated with map-side combining, so the
    shuffle carries at most depth x width cells per group per task.
    """
    depth, width = count_min_shape(eps, delta)
    g = list(group_cols)
    # counted per key first: both the cells and the keys to estimate come from these few rows
    df = saved(df.groupBy(*g, key_col).agg(F.count(F.lit(1)).alias("_n")))
    row = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("_row")

    def cell(frame: DataFrame) -> DataFrame:
        return frame.withColumn("_col", F.pmod(F.xxhash64(F.col(key_col), F.col("_row")), F.lit(width)))

    keys = cell(df.select(*g, key_col, "_n", row))
    cells = keys.groupBy(*g, "_row", "_col").agg(F.sum("_n").alias("_c"))
    return (
        keys.join(cells, [*g, "_row", "_col"], "inner")
        .groupBy(*g, key_col)
        .agg(F.min("_c").alias("estimate"))
    )


def _misra_gries(key_col: str, k: int):
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters: dict[str, int] = {}
        total = 0
        for batch in batches:
            keys = batch.column(key_col).drop_null()
            total += len(keys)
            if not len(keys):
                continue
            vc = pc.value_counts(keys)
            for item, n in zip(vc.field("values").to_pylist(), vc.field("counts").to_pylist()):
                counters[item] = counters.get(item, 0) + n
            if len(counters) > k:
                cut = sorted(counters.values(), reverse=True)[k]
                counters = {key: c - cut for key, c in counters.items() if c > cut}
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([*counters.keys(), None], type=pa.string()),
                pa.array([*counters.values(), total], type=pa.int64()),
                pa.array([False] * len(counters) + [True], type=pa.bool_()),
            ],
            names=["key", "c", "is_total"],
        )

    return summarise


def heavy_hitters(df: DataFrame, key_col: str, min_share: float, err_share: float = 0.001) -> DataFrame:
    """Keys whose estimated share of non-null ``key_col`` rows is at least
    ``min_share - err_share``: every key at or above ``min_share`` is returned,
    none below ``min_share - err_share``.  Columns: key_col, estimate (a lower
    bound within ``err_share x N`` of the true count), n_total.
    """
    k = math.ceil(1 / err_share - 1e-9) - 1
    out = T.StructType(
        [T.StructField("key", T.StringType()), T.StructField("c", T.LongType()), T.StructField("is_total", T.BooleanType())]
    )
    summaries = saved(df.select(key_col).mapInArrow(_misra_gries(key_col, k), out))  # at most k + 1 rows per task
    total = summaries.where("is_total").select(F.coalesce(F.sum("c"), F.lit(0))).scalar()
    merged = summaries.where(~F.col("is_total")).groupBy("key").agg(F.sum("c").alias("estimate"))
    return merged.where(F.col("estimate") >= total * F.lit(round(min_share - err_share, 12))).select(
        F.col("key").alias(key_col), F.col("estimate").cast("long").alias("estimate"), total.alias("n_total")
    )
