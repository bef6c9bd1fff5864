"""Phrases whose words occur together far more often than their parts would by chance.

Every n-gram gets a Rabin-Karp fingerprint from prefix polynomials over words.  Words are
counted by fingerprint, then pairs, then longer runs, and what is frequent enough is kept as
a bit table of fixed size.  A phrase can't be more frequent than its parts, so each count
covers only runs whose parts are in the table before.  A last pass over the texts reads the
words at the places that are left and counts them as text: phrases that share a fingerprint
stay apart, and only frequent ones are ever written out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmetrics.llm.keyfilter import KeyFilter
from playmetrics.session import saved

LONGEST = 5
MIN_COUNT = 100
BREAKS = b".,;:!?\n\x0b\x0c\r"
PIECE_END = re.compile(f"[{BREAKS.decode()}]")
FILTER_BITS = 26
BLOCK = 1 << 18  # characters of text that are hashed at once; the arrays for each take about 100 bytes
HELD = 1 << 20  # fingerprints, or phrases, that a task adds up before it hands them on

LOWER = bytes(c + 32 if 65 <= c <= 90 else 32 if c == 9 else c for c in range(256))
KIND = np.array([1 if c == 32 else 2 if c in BREAKS else 0 for c in range(256)], np.uint8)
BASE, SEED = 0x9E3779B97F4A7C15, 20_240_229


def _mixed(h: np.ndarray) -> np.ndarray:
    """Spread the low bits of sums of products over the whole number."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(29))


class Powers:
    """Powers of an odd base modulo 2**64, and of its inverse, as far as they are needed."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def hashes(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Polynomial hash of values[start:end] for every pair, from one running sum."""
        if len(self.up) < len(values):
            factors = np.full((2, 2 * len(values)), [[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64)
            factors[:, 0] = 1
            self.up, self.down = np.cumprod(factors, axis=1)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(values * self.up[:len(values)])))
        return _mixed((sums[ends] - sums[starts]) * self.down[starts])


class Words:
    """The words of a block of texts in one language: places, pieces and fingerprints."""

    def __init__(self, texts: list[str], lang: str, powers: Powers):
        data = "\n".join(texts).encode().translate(LOWER)
        while b"  " in data:
            data = data.replace(b"  ", b" ")
        codes = np.frombuffer(data, np.uint8)
        kind = KIND[codes]
        edges = np.flatnonzero(np.diff(np.concatenate(([False], kind == 0, [False])).view(np.int8)))
        self.data, self.powers = data, powers
        self.starts, self.ends = edges[::2], edges[1::2]
        self.piece = np.cumsum(kind == 2, dtype=np.int32)[self.starts]
        signs = np.random.default_rng([SEED, *lang.encode()]).integers(1, 1 << 63, 256, np.uint64)
        self.words = powers.hashes(signs[codes], self.starts, self.ends)

    def places(self, size: int, shorter: KeyFilter | None) -> np.ndarray:
        """Where `size` words of one piece begin, both of whose parts of `size` - 1 words may be frequent."""
        one_piece = self.piece[:max(0, len(self.piece) - size + 1)] == self.piece[size - 1:]
        if shorter is None:
            return one_piece
        known = shorter(self.fingerprints(size - 1))
        return one_piece & known[:-1] & known[1:]

    def fingerprints(self, size: int) -> np.ndarray:
        """Of the `size` words from each word on."""
        if size == 1:
            return self.words
        first = np.arange(max(0, len(self.words) - size + 1))
        return self.powers.hashes(self.words, first, first + size)

    def frequent(self, tables: list[KeyFilter]) -> Iterator[tuple[int, np.ndarray]]:
        """Where runs begin that may be frequent, for 1, 2, 3... words.

        A rare run passes a table by chance, and the more often the fuller the table is, so
        only runs whose parts have passed the table before are looked up.
        """
        passed = np.ones(len(self.words) + 1, bool)
        for size, table in enumerate(tables, 1):
            passed = self.places(size, None) & passed[:-1] & passed[1:]
            passed[passed] = table(self.fingerprints(size)[passed])
            yield size, np.flatnonzero(passed)

    def phrases(self, at: np.ndarray, size: int) -> Iterator[bytes]:
        return map(self.data.__getitem__, map(slice, self.starts[at].tolist(), self.ends[at + size - 1].tolist()))


def _parts(text: str) -> Iterator[str]:
    """A text, cut about every `BLOCK` characters where a piece ends, as no phrase goes on there."""
    begin = 0
    while len(text) - begin > BLOCK and (end := PIECE_END.search(text, begin + BLOCK)):
        yield text[begin:end.end()]
        begin = end.end()
    yield text[begin:]


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[str, Words]]:
    """The texts of a task by language, a bounded number of bytes at a time."""
    waiting: dict[str, list[str]] = {}
    sizes, powers = Counter(), Powers()
    for batch in batches:
        for lang, text in ((lang, part) for lang, text in zip(batch["lang"], batch["text"]) for part in _parts(text)):
            waiting.setdefault(lang, []).append(text)
            sizes[lang] += len(text) + 1
            if sizes[lang] >= BLOCK:
                yield lang, Words(waiting.pop(lang), lang, powers)
                del sizes[lang]
            elif len(waiting) > 100:  # many languages: the fullest goes first
                fullest = max(sizes, key=sizes.get)
                yield fullest, Words(waiting.pop(fullest), fullest, powers)
                del sizes[fullest]
    for lang, texts in waiting.items():
        yield lang, Words(texts, lang, powers)


def _fingerprint_counts(docs: DataFrame, size: int, shorter: Broadcast | None) -> DataFrame:
    """Occurrences of every run of `size` words whose parts are among the frequent `shorter` ones."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, total = [], 0
        for _, words in _blocks(batches):
            held.append(words.fingerprints(size)[words.places(size, shorter and shorter.value)])
            total += len(held[-1])
            if total >= HELD:
                yield added(held)
                held, total = [], 0
        if held:
            yield added(held)

    def added(parts: list[np.ndarray]) -> pd.DataFrame:
        found, n = np.unique(np.concatenate(parts), return_counts=True)
        return pd.DataFrame({"fingerprint": found.view(np.int64), "n": n})

    return docs.mapInPandas(run, "fingerprint long, n long").groupBy("fingerprint").agg(F.sum("n").alias("n"))


def phrase_counts(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT,
                  filter_bits: int = FILTER_BITS) -> DataFrame:
    """Every phrase of 1 to `longest` words that occurs `min_count` times or more in its language.

    Columns: lang, phrase, size, a (occurrences) and n (all words of the language).  The
    counts are exact whatever `filter_bits` is; a table of more bits spares work where a
    corpus has more than some ten million frequent word pairs.
    """
    context = docs.sparkSession.sparkContext
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    frequent: list[Broadcast] = []  # by number of words
    for size in range(1, longest + 1):
        counts = _fingerprint_counts(texts, size, frequent[-1] if frequent else None)
        frequent.append(context.broadcast(KeyFilter(counts.where(F.col("n") >= min_count), "fingerprint", filter_bits)))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, Counter] = {}
        for lang, words in _blocks(batches):
            counts = held.setdefault(lang, Counter())
            counts[b""] += len(words.words)
            for size, at in words.frequent([table.value for table in frequent]):
                counts.update(words.phrases(at, size))
            if sum(map(len, held.values())) >= HELD // 4:
                yield from map(rows, held.items())
                held = {}
        yield from map(rows, held.items())

    def rows(found: tuple[str, Counter]) -> pd.DataFrame:
        lang, counts = found
        return pd.DataFrame({"lang": lang, "phrase": [p.decode() for p in counts], "a": list(counts.values())})

    found = texts.mapInPandas(run, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
    found = found.where((F.col("a") >= min_count) | (F.col("phrase") == "")).transform(saved)
    totals = found.where("phrase = ''").select("lang", F.col("a").alias("n"))
    return found.where("phrase <> ''").join(totals, "lang").select(
        "lang", "phrase", F.size(F.split("phrase", " ")).alias("size"), "a", "n")


def collocations(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT, top: int = 2000,
                 absorbed_percent: int = 100, filter_bits: int = FILTER_BITS) -> DataFrame:
    """The `top` phrases of each language by how far they exceed chance.

    `docs` has `lang` (null: `und`) and `text` (null: empty); other columns and repeated
    rows need no care, repeats count.  A phrase of 2 to `longest` words with a occurrences
    is cut after its first k words into parts with l and r occurrences; its score is
    floor(1000 * a * n / (l * r)) at the lowest-scoring cut.  Phrases that lie inside a
    longer one with at least `absorbed_percent` of their occurrences are left out.
    An empty table, or one without frequent phrases, gives no rows.
    """
    phrases = phrase_counts(docs, longest, min_count, filter_bits).transform(saved)
    words = F.split("phrase", " ")
    part = lambda begin, size: F.array_join(F.slice(words, begin, size), " ")
    candidates = phrases.where("size > 1")

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "n", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size")).alias("rest"))
    count_of = lambda text, name: phrases.select("lang", F.col("phrase").alias(text), F.col("a").alias(name))
    exact = {c: f"cast({c} as decimal(19, 0))" for c in "anlr"}
    score = F.expr(f"(1000 * {exact['a']} * {exact['n']}) div ({exact['l']} * {exact['r']})")
    scored = cuts.join(count_of("first", "l"), ["lang", "first"]).join(count_of("rest", "r"), ["lang", "rest"]).groupBy(
        "lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = candidates.where("size > 2").withColumn("of", F.explode(F.sequence(F.lit(2), F.col("size") - 1))).withColumn(
        "at", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("of") + 1)))
    longer = inner.groupBy("lang", part(F.col("at"), F.col("of")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < absorbed_percent * F.col("a")))

    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of each language of the `documents` table."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
