"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.session import saved


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Map every node of `links` to its component: columns `node` and `root`.

    `root` is one node of the component (not necessarily the smallest).  Each round
    merges every node into the neighbour with the lowest hash, so the number of
    rounds grows with the logarithm of the longest path, whatever order the ids
    have.  The merged links and the labels are checkpointed between joins: lineage
    stays short, and both sides of each join are shuffled afresh, so adaptive
    execution can split the partition of a node with very many links.  No join is a
    broadcast, so the driver never holds a table of nodes.  Null ends and self links
    are ignored; an empty table gives an empty result.
    """
    links = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b").distinct().transform(saved)
    labels = None
    salt = 0
    while not links.isEmpty():
        salt += 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c: F.struct(F.xxhash64(F.lit(salt), c).alias("h"), F.col(c).alias("id"))
        step = (
            both.groupBy("a").agg(F.min(rank("b")).alias("low"))
            .select(F.col("a").alias("node"), F.least(rank("a"), F.col("low"))["id"].alias("to"))
            .transform(saved)
        )
        if labels is None:
            labels = step.select("node", F.col("to").alias("root"))
        else:
            labels = (
                labels.join(step.withColumnRenamed("node", "root").hint("merge"), "root", "left")
                .select("node", F.coalesce("to", "root").alias("root"))
                .transform(saved)
            )
        links = (
            links.join(step.select(F.col("node").alias("a"), F.col("to").alias("a2")).hint("merge"), "a")
            .join(step.select(F.col("node").alias("b"), F.col("to").alias("b2")).hint("merge"), "b")
            .where("a2 <> b2")
            .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
            .distinct()
            .transform(saved)
        )
    if labels is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return labels
