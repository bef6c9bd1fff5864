"""Draw the documents that look most like a target collection (importance resampling).

A text is a bag of hashed n-grams.  The log ratio of a bucket's share in the target to its
share in the corpus weighs a document; Gumbel noise, fixed by the document's id, turns the
highest sums into a sample without replacement that is the same on every run.

Words are found on the UTF-8 bytes: one table of 256 bytes lower-cases A to Z and blanks the
separators, `bytes.split` cuts, and `zlib.crc32` continues from the hash of the words before,
so that an n-gram is never joined.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmetrics.session import saved

BUCKETS = 10_000
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
HELD = 500_000  # different hashes that a task keeps
#: Digits, letters and all bytes of non-ASCII characters stay; everything else is blank.
TABLE = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TABLE).split()


def features_of(words: list[bytes], longest: int) -> list[int]:
    """crc32 of every run of 1 to `longest` words, joined by one space."""
    hashes = found = list(map(zlib.crc32, words))
    for size in range(2, longest + 1):
        hashes = list(map(zlib.crc32, [b" " + w for w in words[size - 1:]], hashes))
        found = found + hashes
    return found


def bucket_counts(texts: DataFrame, longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """How many features of all `text` values fall into each bucket: columns bucket, n."""

    def folded(counts: Counter) -> np.ndarray:
        bucket = np.fromiter(counts, np.int64, len(counts)) % buckets
        return np.bincount(bucket, np.fromiter(counts.values(), np.int64, len(counts)), buckets).astype(np.int64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, counts = np.zeros(buckets, np.int64), Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(features_of(words_of(text), longest))
                if len(counts) > HELD:
                    total += folded(counts)
                    counts = Counter()
        total += folded(counts)
        used = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": used, "n": total[used]})

    return texts.select("text").mapInPandas(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))


def _counts_array(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    found = bucket_counts(texts, longest, buckets).toPandas()  # at most one row per bucket
    out = np.zeros(buckets, np.int64)
    out[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """floor(1000 * log ratio) of each bucket's smoothed share in the target to that in the corpus."""
    size = len(corpus)
    ratio = (target + 1.0) * (corpus.sum() + float(size)) / ((corpus + 1.0) * (target.sum() + float(size)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


class _Gains(dict):
    """The gain of each hash, looked up among its bucket's when it is first asked for."""

    def __init__(self, gains: np.ndarray):
        self.gains = gains.tolist()

    def __missing__(self, feature: int) -> int:
        if len(self) > HELD:
            self.clear()
        self[feature] = gain = self.gains[feature % len(self.gains)]
        return gain


def weighted(docs: DataFrame, gains: np.ndarray, longest: int = 1) -> DataFrame:
    """doc_id, n_words, n_features and weight, the mean gain of the features rounded down (none: 0)."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gain_of = _Gains(shared.value)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = words_of(text)
                found = features_of(words, longest)
                rows.append((len(words), len(found), sum(map(gain_of.__getitem__, found)) // max(1, len(found))))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"]).assign(doc_id=batch["doc_id"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, n_words long, n_features long, weight long")


def resample(docs: DataFrame, target: DataFrame, longest: int = 1, buckets: int = BUCKETS, percent: int = PERCENT,
             min_words: int = MIN_WORDS, seed: int = SEED) -> DataFrame:
    """Weight, score and rank of every row of `docs`; the drawn ones have a rank.

    Of the N rows with at least `min_words` words, floor(percent * N / 100) are drawn:
    those with the highest score, ties by `doc_id`.  Texts that are null count as empty.
    A null `doc_id` has noise of its own, like any other id; repeated rows are drawn one by
    one.  An empty target weighs all documents by the corpus alone, and an empty `docs`
    gives no rows.
    """
    gains = bucket_gains(_counts_array(docs, longest, buckets), _counts_array(target, longest, buckets))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    h = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    scored = weighted(docs, gains, longest).withColumn("score", F.col("weight") + noise).withColumn(
        "eligible", F.col("n_words") >= min_words).transform(saved)

    # Scores are whole numbers in a narrow range (logarithms of counts), so their counts are a small table.
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    counts = scored.where("eligible").groupBy("score").count()
    before = counts.select("score", F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("before"))
    drawn = percent * scored.where("eligible").count() // 100
    within = Window.partitionBy("score", "eligible").orderBy("doc_id")
    rank = F.col("before") + F.row_number().over(within)
    return scored.join(before, "score", "left").withColumn("rank", F.when(F.col("eligible"), rank)).select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank"))


def resampled_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tenth of `documents` that looks most like the `benchmark` texts, among all rows."""
    read = lambda name: spark.read.parquet(f"{tables_dir}/{name}.parquet")
    return resample(read("documents"), read("benchmark"))
