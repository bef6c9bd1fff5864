"""Removal of long byte strings that occur more than once, by longest-previous-factor arrays.

The corpus is never sorted as a whole.  Every window of `length` bytes is dealt to a
group named by the smallest hash among its half-length substrings, so equal windows
always meet in one group, and texts that share nothing of half the length never meet.
Runs of neighbouring windows in one group travel together as a zone.  Groups seen once
end there; equal zones are one repeat; only differing zones of a group are compared, by
a suffix array over their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.llm.spans import document_key, merged, without
from playmetrics.session import saved

LENGTH = 400
BLOCK_BYTES = 1 << 20
_rng = np.random.default_rng(7)
BYTE_CODES = _rng.integers(1, 1 << 63, 256, np.uint64)  # spread the byte values over 64 bits
ODD = 0x9E3779B97F4A7C15
ODD_INVERSE = pow(ODD, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _prefix_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Arrays with which any substring is hashed in one step, alike wherever it stands."""
    powers, inverse = _powers(ODD, len(data) + 1), _powers(ODD_INVERSE, len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[np.frombuffer(data, np.uint8)] * powers[:-1], out=sums[1:])
    return sums, inverse


def zones(data: bytes, length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Group, digest, start, end and `inner` of every zone (none if the text is shorter than `length`).

    `inner` marks zones that may hold one window twice.  That takes a window whose
    smallest hash is at its very start and returns in the window after it.
    """
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, bool),)
    half = length // 2
    sums, inverse = _prefix_hashes(data)
    hashes = _mixed((sums[half:] - sums[:-half]) * inverse[:len(data) - half + 1])
    low = hashes
    width, span = length - half + 1, 1
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    if span < width:
        low = np.minimum(low[:span - width], low[width - span:])
    first = np.flatnonzero(np.concatenate(([True], low[1:] != low[:-1])))
    end = np.concatenate((first[1:], [len(low)])) + length - 1
    digest = _mixed((sums[end] - sums[first]) * inverse[first] + (end - first).astype(np.uint64))
    again = (hashes[:len(low)] == low) & np.concatenate((low[1:] == low[:-1], [False]))
    return low[first].view(np.int64), digest.view(np.int64), first, end, np.logical_or.reduceat(again, first)


def _previous_smaller(values: np.ndarray) -> np.ndarray:
    """Index of the nearest smaller value before each one, -1 if there is none."""
    found = np.arange(-1, len(values) - 1)
    ended = np.append(values, -1)  # index -1 holds a value below all others
    open_ = np.flatnonzero(ended[found] > values)
    while len(open_):
        found[open_] = found[found[open_]]
        open_ = open_[ended[found[open_]] > values[open_]]
    return found


def repeated_windows(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where windows of `length` bytes repeat in a few texts.

    Returns the first position of each text in their concatenation, and two flags for every
    position: the window there also starts earlier, and later.  Suffixes are sorted by
    their first `length` bytes or more; the previous and next suffix that start earlier in
    the text have the longest earlier match, which counts if it is long enough.
    """
    sizes = np.array([len(t) + 1 for t in texts])
    starts = np.cumsum(sizes) - sizes
    joined = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64)
    joined[starts + sizes - 1] = 256 + np.arange(len(texts))  # each text ends in a sign of its own
    ranks, known, levels = joined, 1, [joined]
    while known < length:
        ahead = np.zeros_like(ranks)
        ahead[:-known] = ranks[known:] + 1
        key = ranks * (len(joined) + 258 + len(texts)) + ahead
        order = np.argsort(key, kind="stable")
        key = key[order]
        ranks = np.empty_like(ranks)
        ranks[order] = np.cumsum(np.concatenate(([0], key[1:] != key[:-1])))
        known *= 2
        levels.append(ranks)
    if length == 1:
        order = np.argsort(joined, kind="stable")
    part = levels[-1 if known == length else -2]  # ranks by the largest power of two up to `length`
    shift = length - (known if known == length else known // 2)

    def matches(other: np.ndarray) -> np.ndarray:
        """Whether the suffixes at `order` and `order[other]` share `length` bytes; False for -1."""
        a, b = order, order[other]
        inside = (other >= 0) & (np.maximum(a, b) + shift < len(joined))
        a, b = np.where(inside, a, 0), np.where(inside, b, 0)
        return inside & (part[a] == part[b]) & (part[a + shift] == part[b + shift])

    flags = []
    for place in (order, len(order) - 1 - order):  # mirrored places give the longest later match
        before = _previous_smaller(place)
        after = len(order) - 1 - _previous_smaller(place[::-1])[::-1]
        after[after == len(order)] = -1
        flag = np.empty(len(order), bool)
        flag[order] = matches(before) | matches(after)
        flags.append(flag)
    return starts, flags[0], flags[1]


def _covered(offsets: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Union of the windows at ascending offsets."""
    if not len(offsets):
        return []
    cut = np.flatnonzero(np.diff(offsets) > length)
    return list(zip(offsets[np.concatenate(([0], cut + 1))].tolist(), (offsets[np.concatenate((cut, [-1]))] + length).tolist()))


def _zone_rows(docs: DataFrame, length: int) -> DataFrame:
    """One row per zone: group, digest, inner, at (document, start, end)."""
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                found = [zones((t or "").encode("utf-8", "surrogatepass"), length) for t in part["text"]]
                sizes = [len(f[0]) for f in found]
                columns = dict(zip(("group", "digest", "start", "end", "inner"), map(np.concatenate, zip(*found))))
                yield pd.DataFrame({
                    "id": part["id"].repeat(sizes).to_numpy(), "text_digest": part["text_digest"].repeat(sizes).to_numpy(), **columns})

    rows = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_digest"), "text")
    found = rows.mapInPandas(run, f"id {kind}, text_digest long, group long, digest long, start int, end int, inner boolean")
    doc = F.struct("id", F.col("text_digest").alias("digest"))
    return found.select("group", "digest", "inner", F.struct(doc.alias("doc"), "start", "end").alias("at"))


def _compared(texts: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Repeated windows of each zone, from suffix arrays over whole groups, a block at a time."""

    def block(rows: list[pd.DataFrame]) -> pd.DataFrame:
        part = pd.concat(rows)
        starts, earlier, later = repeated_windows(part["bytes"].tolist(), length)
        hit = earlier if keep_first else earlier | later
        spans = [_covered(np.flatnonzero(hit[s:s + len(t)]), length) for s, t in zip(starts, part["bytes"])]
        return pd.DataFrame({"group": part["group"], "digest": part["digest"], "spans": [[{"start": a, "end": b} for a, b in x] for x in spans]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, last = [], 0, None
        for batch in batches:
            for group, rows in batch.groupby("group", sort=False):
                if size > BLOCK_BYTES and group != last:
                    yield block(held)
                    held, size = [], 0
                held.append(rows)
                size, last = size + int(rows["bytes"].map(len).sum()), group
        if held:
            yield block(held)

    dealt = texts.repartition("group").sortWithinPartitions("group", "at").select("group", "digest", "bytes")
    return dealt.mapInPandas(run, SPANS)


SPANS = "group long, digest long, spans array<struct<start: int, end: int>>"


def _counted(texts: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The same for groups too large for one task: digests of their windows, added up over all tasks."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for group, digest, data in zip(batch["group"], batch["digest"], batch["bytes"]):
                sums, inverse = _prefix_hashes(data)
                found = _mixed((sums[length:] - sums[:-length]) * inverse[:len(data) - length + 1])
                yield pd.DataFrame({"group": group, "digest": digest, "window": found.view(np.int64), "offset": np.arange(len(found))})

    ranks = texts.select("group", "digest", "at")
    windows = texts.select("group", "digest", "bytes").mapInPandas(run, "group long, digest long, window long, offset int").join(ranks, ["group", "digest"])
    place = F.struct("at", "offset")
    again = windows.groupBy("window").agg(F.count("*").alias("times"), F.min(place).alias("first")).where("times > 1").transform(saved)
    hits = windows.join(again, "window")
    hits = hits.where(place > F.col("first")) if keep_first else hits
    window = F.struct(F.col("offset").alias("start"), (F.col("offset") + length).cast("int").alias("end"))
    return hits.groupBy("group", "digest").agg(F.collect_list(window).alias("spans"))


def repeated_spans(docs: DataFrame, length: int = LENGTH, keep_first: bool = True, group_bytes: int = 4 * BLOCK_BYTES) -> DataFrame:
    """`doc` (see `document_key`) and `spans`: byte ranges covered by repeated strings of `length` bytes."""
    groups = (
        _zone_rows(docs, length).groupBy("group")
        .agg(F.count("*").alias("n"), F.min("digest").alias("a"), F.max("digest").alias("b"), F.max("inner").alias("inner"))
        .where("n > 1 or inner").select("group", F.expr("a <> b or inner").alias("differ")).transform(saved)
    )
    found = _zone_rows(docs, length).drop("inner").join(groups, "group").transform(saved)
    distinct = found.groupBy("group", "digest", "differ").agg(F.count("*").alias("times"), F.min("at").alias("at")).transform(saved)

    open_ = distinct.where("differ")
    wanted = open_.groupBy(F.col("at.doc").alias("_doc")).agg(F.collect_list(F.struct("group", "digest", "at")).alias("zones"))
    sources = docs.select(document_key().alias("_doc"), F.col("text").cast("binary").alias("bytes"))
    zone = F.col("zone")
    texts = (
        sources.join(wanted, "_doc").select("bytes", F.explode("zones").alias("zone"))
        .select("zone.group", "zone.digest", "zone.at", F.substring("bytes", zone["at"]["start"] + 1, zone["at"]["end"] - zone["at"]["start"]).alias("bytes"))
        .dropDuplicates(["group", "digest"]).transform(saved)
    )
    sizes = texts.groupBy("group").agg(F.sum(F.length("bytes")).alias("size")).where(F.col("size") > group_bytes).select("group").transform(saved)
    spans = _compared(texts.join(sizes, "group", "left_anti"), length, keep_first).unionByName(
        _counted(texts.join(sizes, "group", "left_semi"), length, keep_first))

    judged = distinct.select("group", "digest", "times", F.col("at").alias("first")).join(spans, ["group", "digest"], "left").transform(saved)
    whole = F.col("at") > F.col("first") if keep_first else F.col("times") > 1
    inside = F.transform(F.coalesce("spans", F.array().cast("array<struct<start: int, end: int>>")), lambda s: F.struct(
        (s["start"] + F.col("at.start")).alias("start"), (s["end"] + F.col("at.start")).alias("end")))
    cut = F.when(whole, F.array(F.struct("at.start", "at.end"))).otherwise(inside)
    return found.join(judged, ["group", "digest"]).select("at.doc", F.explode(cut).alias("span")).groupBy("doc").agg(F.collect_list("span").alias("spans"))


def remove_repeated_substrings(docs: DataFrame, length: int = LENGTH, keep_first: bool = True) -> DataFrame:
    """`doc_id`, `text`, `removed` (byte ranges in the text's UTF-8 form) and `kept` (the remaining bytes).

    A byte goes if a string of `length` bytes covers it that also starts anywhere else in
    the corpus, in the same document or another; matches may overlap but never cross
    documents.  With `keep_first` the earliest copy (smallest doc_id, then position) stays.
    Null texts count as empty.  Rows that repeat id and text get equal results.
    """
    spans = repeated_spans(docs, length, keep_first)

    @F.pandas_udf("kept binary, removed array<struct<start: int, end: int>>")
    def cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for t, found in zip(text, spans):
            gone = [] if found is None else merged((s["start"], s["end"]) for s in found)
            rows.append((without((t or "").encode("utf-8", "surrogatepass"), gone), [{"start": a, "end": b} for a, b in gone]))
        return pd.DataFrame(rows, columns=["kept", "removed"])

    joined = docs.select("doc_id", "text", document_key().alias("_doc")).join(spans.select(F.col("doc").alias("_doc"), "spans"), "_doc", "left")
    return joined.withColumn("_cut", cut("text", "spans")).select("doc_id", "text", "_cut.removed", "_cut.kept")


def documents_without_repeated_substrings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without any string of 400 bytes that occurs twice: sizes and digest, the byte
    ranges that were cut (`removed`) and the `text` that is left.  Cuts follow bytes; what is
    left of a character that was cut in two reads U+FFFD in `text`, while the digest has its bytes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    done = remove_repeated_substrings(docs, keep_first=False)
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return done.select(
        "doc_id", size.alias("n_bytes"), (size - F.octet_length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"), "removed",
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"))
