"""Enriching plays with customers: from a snapshot, or as known at play time.

Three operators:

* ``latest_by_key`` -- the last change per key wins whole (a changelog table).
* ``enrich_static`` -- plays left-joined to a snapshot table on a numeric id.
* ``enrich_as_of`` -- each play takes the latest change of its customer whose
  time is at or before the play's (a stream-table join by event time).

The as-of join is the one operator Spark has no built-in for.  Each change is valid from
its time until the customer's next one, so the join is on the customer and a time range.
Validity is cut into slices, which become part of the join key: a play meets only the
changes of its own slice, however often a customer changed before.  Plays are neither
sorted by time nor gathered per customer, and adaptive execution can split those of a
shared account.

Changes travel as one struct, so a null field in a newer change never lets an
older value through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmetrics.functions.columns import DAY_MS, epoch_ms
from playmetrics.session import saved

SLICE_MS = 7 * DAY_MS


def latest_by_key(changes: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """One row per key: the value columns of the row with the greatest order tuple.

    A grouped ``max_by`` with partial aggregation, so a key with many changes
    is reduced map-side before the shuffle.
    """
    order = F.struct(*[F.col(c) for c in order_cols])
    keep = F.struct(*[F.col(c) for c in [*value_cols, *order_cols]])
    return changes.groupBy(*key_cols).agg(F.max_by(keep, order).alias("_w")).select(*key_cols, "_w.*")


def enrich_static(plays: DataFrame, play_key: Column, snapshot: DataFrame, snapshot_key: str = "id", how: str = "left") -> DataFrame:
    """Join every play to every snapshot row whose ``snapshot_key`` equals ``play_key``.

    Repeated snapshot rows each match.  Spark picks the strategy from table sizes, and
    adaptive execution splits the partition of a customer with very many plays.
    """
    keyed = plays.withColumn("_k", play_key)
    return keyed.join(snapshot, keyed["_k"] == snapshot[snapshot_key], how).drop("_k")


def enrich_as_of(
    plays: DataFrame,
    changes: DataFrame,
    play_key: str,
    change_key: str,
    play_time: str,
    change_order: Sequence[str],
    change_cols: Sequence[str],
    how: str = "left",
    slice_ms: int = SLICE_MS,
) -> DataFrame:
    """Attach to each play the latest change with equal key and time <= the play's.

    ``change_order`` starts with the time column (a timestamp like ``play_time``, or a
    numeric position such as a shared arrival counter) and continues with tie-breakers
    (for example partition, offset, record).  The result is the play's columns plus a
    struct column ``change`` holding ``change_cols`` and ``changed_at`` (null when there is
    none); ``how='inner'`` drops plays without one.  Plays with a null key never match.
    """
    time = change_order[0]

    def slice_of(df: DataFrame, name: str) -> Column:
        is_time = isinstance(df.schema[name].dataType, (T.TimestampType, T.TimestampNTZType))
        return F.floor((epoch_ms(name) if is_time else F.col(name)) / F.lit(slice_ms))

    following = Window.partitionBy("_key").orderBy(*change_order)
    valid = saved(
        changes.where(F.col(change_key).isNotNull() & F.col(time).isNotNull())
        .withColumn("_key", F.col(change_key).cast("string"))
        .withColumn("_until", F.lead(time).over(following))
        .where(F.col("_until").isNull() | (F.col("_until") > F.col(time)))  # of changes at one time the last holds
        .select("_key", F.col(time).alias("_from"), "_until",
                F.struct(*change_cols, F.col(time).alias("changed_at")).alias("change"))
    )
    last = valid.agg(F.max(slice_of(valid, "_from"))).first()[0] or 0  # plays after all changes share this slice
    sliced = valid.withColumn("_slice", F.explode(F.sequence(slice_of(valid, "_from"), F.coalesce(slice_of(valid, "_until"), F.lit(last)))))

    spread = F.when(F.col(play_key).isNull(), -1 - F.pmod(F.xxhash64(play_time), F.lit(1000))).otherwise(F.least(slice_of(plays, play_time), F.lit(last)))
    asked = plays.withColumn("_slice", spread).alias("p")
    known = (
        (F.col(f"p.{play_key}").cast("string") == F.col("c._key")) & (F.col("p._slice") == F.col("c._slice"))
        & (F.col(f"p.{play_time}") >= F.col("c._from")) & (F.col("c._until").isNull() | (F.col(f"p.{play_time}") < F.col("c._until")))
    )
    return asked.join(sliced.alias("c"), known, how).select(*[F.col(f"p.{c}") for c in plays.columns], "c.change")
