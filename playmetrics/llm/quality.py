"""Quality rules for documents, with repetition measured on a suffix array of their words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_REPEAT = 5  # words
MAX_COVERED = 0.15
MAX_LONGEST = 40  # words
MIN_WORDS = 10
BLANKS = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"


def suffix_repeats(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Suffix order of a sequence of word numbers, and the common prefix of each suffix with the next.

    Ranks by the first 1, 2, 4, ... words are refined until all suffixes differ; the same
    ranks then give the common prefixes, from the longest step down.
    """
    size = len(words)
    ranks, step, levels = np.unique(words, return_inverse=True)[1].astype(np.int64), 1, []
    while True:
        levels.append((step, ranks))
        ahead = np.zeros(size, np.int64)
        ahead[:max(0, size - step)] = ranks[step:] + 1
        key = ranks * (size + 1) + ahead
        order = np.argsort(key)
        new = np.cumsum(np.concatenate(([0], np.diff(key[order]) != 0)))
        ranks = np.empty(size, np.int64)
        ranks[order] = new
        step *= 2
        if new[-1] == size - 1:
            break
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(size - 1, np.int64)
    for step, ranks in reversed(levels):
        inside = np.maximum(a, b) + step <= size
        same = inside & (ranks[np.where(inside, a, 0)] == ranks[np.where(inside, b, 0)])
        common += step * same
        a += step * same
        b += step * same
    return order, common


def _any_window_twice(words: np.ndarray, width: int) -> bool:
    """Whether some window of words may occur twice (never False when one does)."""
    if len(words) <= width:
        return False
    hashed = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        hashed = (hashed ^ words[i:len(words) - width + 1 + i].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(31)
    hashed.sort()
    return bool((hashed[1:] == hashed[:-1]).any())


def repetition(words: list[str], min_repeat: int = MIN_REPEAT) -> tuple[int, int]:
    """Words covered by repeated passages of at least `min_repeat` words, and the longest such passage.

    Neighbours in suffix order bound the maximal repeats, so the union of their common
    prefixes covers every passage that occurs twice or more, the first copy included.
    """
    numbers: dict[str, int] = {}
    codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    if not _any_window_twice(codes, min_repeat):
        return 0, 0
    order, common = suffix_repeats(codes)
    found = common >= min_repeat
    length = common[found]
    change = np.zeros(len(codes) + 1, np.int64)
    for start in (order[:-1][found], order[1:][found]):
        np.add.at(change, start, 1)
        np.add.at(change, start + length, -1)
    return int((np.cumsum(change) > 0).sum()), int(length.max(initial=0))


def measures(text: str | None) -> tuple[int, int, int, int, int, int]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and longest_repeat of a text."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()  # bytes split at ASCII blanks only
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    covered, longest = repetition(words)
    return (
        len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)), covered, longest,
    )


def quality(docs: DataFrame, max_covered: float = MAX_COVERED, max_longest: int = MAX_LONGEST) -> DataFrame:
    """Measures and verdict for every document.

    `base_failed`: fewer than 10 words, or over a fifth of the words in repeated five-word
    windows.  `kept`: the base holds, repeated passages cover at most `max_covered` of the
    words, and none is longer than `max_longest` words.  Null texts count as empty; rows
    that repeat an id are judged one by one.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = pd.DataFrame([measures(t) for t in batch["text"]], columns=list(names), dtype="int64")
            yield pd.concat([batch["doc_id"].reset_index(drop=True), found], axis=1)

    kind = docs.schema["doc_id"].dataType.simpleString()
    measured = docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, " + ", ".join(f"{n} long" for n in names))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    calm = (F.col("n_repeat_words") <= max_covered * F.col("n_words")) & (F.col("longest_repeat") <= max_longest)
    return measured.select("*", failed.alias("base_failed"), (~failed & calm).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality(spark.read.parquet(f"{tables_dir}/documents.parquet"))
