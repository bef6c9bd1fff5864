"""Near-duplicate texts by SimHash fingerprints, linked through pigeonring filtering.

Two 64-bit fingerprints are cut into the same ring of segments.  If they differ in
at most k bits, some segment starts a chain whose cumulative difference never
exceeds its proportional share of k: l segments of m differ in at most l*k/m bits.
While that share is below one bit the segments must be equal, which gives the join
key; the longer chains and then the full distance are checked on the joined pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.llm.components import connected_components
from playmetrics.session import saved

BITS = 64
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3, seed: int = 42) -> int:
    """SimHash of the word shingles of a text, unsigned; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *ends[:-1].tolist()]
    stops = (ends - 1).tolist()[shingle_words - 1:] or [len(joined)]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for lo in range(0, len(stops), BLOCK):
        part = stops[lo:lo + BLOCK]
        hashes = np.array([digest(joined[s:e], seed) for s, e in zip(starts[lo:], part)], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(stops), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """`doc_id` and `fp` (the fingerprint as a signed long) of every row."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fps = np.array([fingerprint(t, shingle_words) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fp": fps.view(np.int64)})

    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fp long")


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _chains(segments: int) -> list[list[int]]:
    """Per starting segment, the bit masks of its chains of 1, 2, ... segments."""
    cuts = [BITS * i // segments for i in range(segments + 1)]
    parts = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(cuts, cuts[1:])]
    out = []
    for start in range(segments):
        masks, mask = [], 0
        for step in range(segments):
            mask |= parts[(start + step) % segments]
            masks.append(mask)
        out.append(masks)
    return out


def links(fps: DataFrame, max_distance: int = 2, segments: int = 5, pair_limit: int = 64) -> DataFrame:
    """Links (`a`, `b`) that connect all distinct fingerprints within `max_distance` bits.

    `fps` has one row per distinct `fp`.  Fingerprints sharing a join key are compared
    pairwise while there are at most `pair_limit` of them.  A larger group (copies with
    small changes, say) would give a quadratic number of pairs; there every fingerprint
    lists the points within half the distance instead, and those that meet in a point
    are linked to one of them.  Two fingerprints meet in a point exactly when they are
    within `max_distance`, so the components are the same, from a linear number of rows.
    """
    if max_distance < 2 or max_distance % 2 or segments <= max_distance:
        raise ValueError("max_distance must be even and positive, segments larger than max_distance")
    chains = _chains(segments)
    equal = -(-segments // max_distance) - 1  # segments whose share of the distance is below one bit
    keyed = fps.select("fp", F.explode(F.array(*[
        F.struct(F.lit(i).alias("start"), F.col("fp").bitwiseAND(F.lit(_signed(masks[equal - 1]))).alias("key"))
        for i, masks in enumerate(chains)
    ])).alias("k")).select("fp", "k.start", "k.key")
    sizes = keyed.groupBy("start", "key").count().where("count > 1").transform(saved)
    grouped = keyed.join(sizes.hint("merge"), ["start", "key"]).transform(saved)

    small = grouped.where(F.col("count") <= pair_limit)
    differ = F.col("a").bitwiseXOR(F.col("b"))
    within = F.lit(False)
    for i, masks in enumerate(chains):
        checks = F.col("start") == i
        for length in range(equal + 1, segments + 1):
            part = differ.bitwiseAND(F.lit(_signed(masks[length - 1])))
            checks &= F.bit_count(part) <= length * max_distance // segments
        within |= checks
    pairs = (
        small.select("start", "key", F.col("fp").alias("a"))
        .join(small.select("start", "key", F.col("fp").alias("b")).hint("merge"), ["start", "key"])
        .where(F.col("a") < F.col("b")).where(within)
        .select("a", "b")
    )

    flips = [0] + [
        _signed(sum(1 << bit for bit in bits))
        for size in range(1, max_distance // 2 + 1) for bits in combinations(range(BITS), size)
    ]
    met = (
        grouped.where(F.col("count") > pair_limit).select("fp").distinct()
        .select("fp", F.explode(F.transform(F.lit(flips), lambda m: F.col("fp").bitwiseXOR(m))).alias("point"))
        .groupBy("point").agg(F.sort_array(F.collect_set("fp")).alias("near"))  # at most len(flips) entries
        .where(F.size("near") > 1)
        .select(F.col("near")[0].alias("a"), F.explode(F.slice("near", 2, len(flips))).alias("b"))
    )
    return pairs.unionByName(met)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 2, segments: int = 5) -> DataFrame:
    """`doc_id`, `fingerprint` (16 hex digits) and `component_id` of every document.

    `component_id` is the smallest doc_id reachable over links of at most
    `max_distance` differing bits.  Null and word-free texts have fingerprint zero and
    are linked like any other; repeated rows stay repeated; other columns of `docs` are
    not read.  An empty table gives an empty result.  Tables of fingerprints are joined by
    sorting, never by a broadcast, which would pass them through the driver.
    """
    prints = fingerprints(docs, shingle_words).transform(saved)
    classes = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")).transform(saved)
    roots = connected_components(links(classes.select("fp"), max_distance, segments))
    rooted = (
        classes.join(roots.withColumnRenamed("node", "fp").hint("merge"), "fp", "left")
        .select("fp", "first_id", F.coalesce("root", "fp").alias("root")).transform(saved)
    )
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id")).transform(saved)
    members = rooted.join(lowest.hint("merge"), "root").select("fp", "component_id").transform(saved)
    return prints.join(members.hint("merge"), "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate component of every document: three-word shingles, two bits."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
