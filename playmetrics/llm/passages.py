"""Removal of passages that repeat within or across documents, by hashing parts of lines.

A line is cut into units where sentences begin: after a closing sign and at words with a
capital.  A passage pasted into the middle of a line therefore has the same units in
every document.  From each unit the shortest run of units with at least `min_words`
words is hashed, so short phrases that recur by chance are never compared alone.  Long
units without such signs are cut again at words chosen by their letters.  Every whole
line is hashed as well, however short.  In scripts without spaces two characters count
as a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.llm.keyfilter import KeyFilter
from playmetrics.llm.spans import document_key, merged, without
from playmetrics.session import saved

MIN_WORDS = 8
FILTER_BITS = 27
_PLANE = [chr(c) for c in range(1 << 16)]
SPACE = np.array([c.isspace() for c in _PLANE])
CAPITAL = np.array([c.isupper() for c in _PLANE])
CLOSING = np.isin(np.arange(1 << 16), [ord(c) for c in ".!?…。！？"])
UNSPACED = np.zeros(1 << 16, bool)  # Thai to Lao, Burmese, Khmer, kana and Chinese characters
for _first, _last in ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF)):
    UNSPACED[_first:_last + 1] = [c.isalpha() for c in _PLANE[_first:_last + 1]]
LETTER = np.array([c.isalnum() for c in _PLANE])
ODD = 0x9E3779B97F4A7C15
ODD_INVERSE = pow(ODD, -1, 1 << 64)


def runs(text: str | None, min_words: int = MIN_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digest, start and end of every line of a text and of the run of units from each unit."""
    text = text or ""
    codes = np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), 0xFFFF)
    space, single = SPACE[codes], UNSPACED[codes]
    starts = ~space & np.concatenate(([True], space[:-1]))
    starts |= single
    starts[1:] |= single[:-1] & LETTER[codes[1:]]
    word = np.flatnonzero(starts)  # first characters of words
    size = np.concatenate(([0], np.cumsum(2 - single[word])))  # in half words
    if size[-1] < 2 * min_words:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    ends = np.flatnonzero(~space & np.concatenate((space[1:] | starts[1:], [True]))) + 1
    breaks = np.concatenate(([0], np.cumsum(codes == 10)))
    line = np.concatenate(([True], breaks[word[1:]] > breaks[ends[:-1]]))
    opens = CAPITAL[codes[word]] | line
    opens[1:] |= CLOSING[codes[ends[:-1] - 1]]
    low = text.lower()
    low = low if len(low) == len(text) else text

    def parts(opens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """First word, last word + 1, end (with the white space after it) and digest of each part."""
        first = np.flatnonzero(opens)
        last = np.concatenate((first[1:], [len(word)]))
        digests = np.array([xxhash.xxh64_intdigest(" ".join(low[a:b].split()).encode("utf-8", "surrogatepass"))
                            for a, b in zip(word[first].tolist(), ends[last - 1].tolist())], np.uint64)
        return first, last, np.concatenate((word[first[1:]], ends[-1:])), digests

    def joined(opens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Digest, first word and end of the runs."""
        first, last, until, units = parts(opens)
        # A run's digest is a polynomial over its units, so that it doesn't depend on where the run starts.
        with np.errstate(over="ignore"):
            powers = np.full(len(units) + 1, ODD, np.uint64)
            inverse = np.full(len(units) + 1, ODD_INVERSE, np.uint64)
            powers[0] = inverse[0] = 1
            powers, inverse = np.cumprod(powers), np.cumprod(inverse)
            sums = np.zeros(len(units) + 1, np.uint64)
            np.cumsum(units * powers[:-1], out=sums[1:])
            stop = np.searchsorted(size[last], size[first] + 2 * min_words) + 1  # units up to the one that completes the run
            whole = stop <= len(units)
            start, stop = np.flatnonzero(whole), stop[whole]
            digests = (sums[stop] - sums[start]) * inverse[start]
            digests ^= digests >> np.uint64(32)
        return digests, first[start], until[stop - 1]

    first, _, until, digests = parts(line)
    found = [(~digests, first, until), joined(opens)]
    edges = np.append(np.flatnonzero(opens), len(word))
    long = np.repeat(np.diff(size[edges]) >= 8 * min_words, np.diff(edges))
    if long.any():
        letters = np.frombuffer(low.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
        chosen = ((letters[word] * 73856093 ^ letters[ends - 1] * 19349663 ^ (ends - word) * 83492791) >> 7) % 4 == 0
        digests, first, until = joined(opens | (long & chosen))
        found.append((digests[long[first]] ^ np.uint64(ODD), first[long[first]], until[long[first]]))
    digests, first, until = (np.concatenate(column) for column in zip(*found))
    return digests.view(np.int64), word[first], until


def passage_runs(docs: DataFrame, min_words: int = MIN_WORDS, wanted: KeyFilter | None = None) -> DataFrame:
    """One row per run: `digest`, `doc` (see `document_key`) and `span` (start << 32 | end, in characters).

    With `wanted`, runs whose digest is surely not in that filter are left out.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(wanted)

    def chosen(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        digests, starts, ends = runs(text, min_words)
        if shared.value is None:
            return digests, starts, ends
        keep = shared.value(digests.view(np.uint64))
        return digests[keep], starts[keep], ends[keep]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.iloc[at:at + 256]
                found = [chosen(text) for text in part["text"]]
                sizes = [len(d) for d, _, _ in found]
                yield pd.DataFrame({
                    "digest": np.concatenate([d for d, _, _ in found]),
                    "id": part["id"].repeat(sizes).to_numpy(),
                    "text_digest": part["text_digest"].repeat(sizes).to_numpy(),
                    "span": np.concatenate([s << 32 | e for _, s, e in found]),
                })

    rows = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_digest"), "text")
    return rows.mapInPandas(run, f"digest long, id {kind}, text_digest long, span long").select(
        "digest", F.struct("id", F.col("text_digest").alias("digest")).alias("doc"), "span")


def repeated_spans(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """`doc` and `spans`: all runs of a document that occur earlier, in id and text order.

    Digests are added up before they are shuffled, and the table of repeated ones is
    written before the join, so a passage that a third of all documents share is spread
    over tasks.  The runs are computed anew for the join: that costs less than keeping
    them, and only those that may be repeated leave their task.
    """
    repeated = (
        passage_runs(docs, min_words).groupBy("digest")
        .agg(F.count("*").alias("times"), F.min(F.struct("doc", "span")).alias("kept"))
        .where("times > 1").select("digest", "kept").transform(saved)
    )
    later = passage_runs(docs, min_words, KeyFilter(repeated, "digest", FILTER_BITS)).join(repeated, "digest").where(F.struct("doc", "span") > F.col("kept"))
    return later.groupBy("doc").agg(F.collect_list("span").alias("spans"))


def remove_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """All columns of `docs`, repeated passages cut from `text`, and `removed`.

    Every line, and every passage of at least `min_words` words, stays where it first occurs
    (smallest doc_id, then position) and is cut everywhere else.  `removed` lists the cut spans as
    character offsets in the original text.  Case and white space don't matter for the
    comparison.  Null texts and those of fewer words stay as they are, rows that repeat id and text
    get equal results, and an existing column `removed` is replaced.
    """
    spans = repeated_spans(docs, min_words)

    @F.pandas_udf("text string, removed array<struct<start: int, end: int>>")
    def cut(text: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for t, found in zip(text, spans):
            gone = [] if found is None else merged((s >> 32, s & 0xFFFFFFFF) for s in found.tolist())
            rows.append((without(t, gone) if gone else t, [{"start": a, "end": b} for a, b in gone]))
        return pd.DataFrame(rows, columns=["text", "removed"])

    joined = docs.withColumn("_doc", document_key()).join(spans.select(F.col("doc").alias("_doc"), F.col("spans").alias("_spans")), "_doc", "left")
    done = joined.withColumn("_cut", cut("text", "_spans"))
    kept = [F.col("_cut.text").alias("text") if c == "text" else F.col(f"`{c}`") for c in docs.columns if c != "removed"]
    return done.select(*kept, F.col("_cut.removed").alias("removed"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without passages seen earlier, with the offsets of what was cut."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_passages(docs)
