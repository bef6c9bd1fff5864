"""Toxicity of texts from two class-conditional language models.

Both models are Kneser-Ney models of words.  A word keeps what its count in the class
exceeds the discount by.  The discounted mass falls back to continuation counts, the number
of different words that a word follows, which both classes share.  A word that is rare in
both classes therefore looks the same to both models, however odd it is.

A text is scored by its most toxic passage: the largest difference of the two
log-likelihoods per word over any window of fixed length.  Only words with evidence need a
ratio of their own.  Their table is bounded by the number of labelled texts that are learnt
from, so it is sent to every task, and scoring moves no text between machines.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.session import saved

DISCOUNT = 3
WINDOW = 3
LABELLED_ROWS = 200_000
BLOCK = 1 << 20  # characters of a text that are split into words at once
HELD = 100_000  # different words, or pairs, that a task adds up before it hands them on
SLOPE = 3.0
BINS, LOW, HIGH = 1200, -6.0, 12.0
#: Words are cut after six letters, so inflected forms count together and scripts without spaces have words too.
WORD = re.compile(r"[^\W_]{1,6}")


def _word_blocks(text: str | None) -> Iterator[list[str]]:
    """The lower-cased words of a text, a bounded number of characters at a time."""
    text, at = text or "", 0
    while at < len(text):
        end = text.rfind(" ", at + 1, at + BLOCK) if at + BLOCK < len(text) else len(text)
        end = end if end > 0 else at + BLOCK
        yield WORD.findall(text[at:end].lower())
        at = end


class _Ratios(dict):
    """Log-likelihood ratios by word; all words without evidence share one."""

    def __init__(self, ratios: dict[str, float], other: float):
        super().__init__(ratios)
        self.other = other

    def __missing__(self, word: str) -> float:
        return self.other


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood ratios of words, and the mean ratio from which a passage is toxic."""

    ratios: dict[str, float] = field(default_factory=dict)
    other: float = 0.0
    threshold: float = HIGH + 1


def _excess_of(text: str | None, ratios: _Ratios) -> float:
    """Largest mean ratio over a window; the lowest value for texts without words."""
    best, last = LOW, np.zeros(0)
    for words in _word_blocks(text):
        found = np.concatenate((last, np.fromiter(map(ratios.__getitem__, words), float, len(words))))
        if len(found):
            width = min(WINDOW, len(found))
            total = np.concatenate(([0.0], np.cumsum(found)))
            best = max(best, float((total[width:] - total[:-width]).max()) / width)
            last = found[-(WINDOW - 1):]
    return best


def word_counts(labelled: DataFrame) -> DataFrame:
    """Texts of either class that hold each word: columns word, ordinary, toxic.

    A text counts once for a word, so a repetitive one has no more say than others.
    """

    def rows(counts: tuple[Counter, Counter]) -> pd.DataFrame:
        words = list(counts[0] | counts[1])
        return pd.DataFrame({"word": words} | {k: [c[w] for w in words] for k, c in zip(("ordinary", "toxic"), counts)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter(), Counter()
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                counts[toxic].update(set().union(*_word_blocks(text)))
                if len(counts[0]) + len(counts[1]) > HELD:
                    yield rows(counts)
                    counts = Counter(), Counter()
        if any(counts):
            yield rows(counts)

    parts = labelled.select("text", "toxic").mapInPandas(run, "word string, ordinary long, toxic long")
    return parts.groupBy("word").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))


def continuation_counts(labelled: DataFrame, words: list[str]) -> dict[str, int]:
    """About how many different words each of `words` follows, over all texts of both classes."""
    known = labelled.sparkSession.sparkContext.broadcast({w: i for i, w in enumerate(words)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, pairs = known.value, set()
        for batch in batches:
            for text in batch["text"]:
                before = ""
                for block in _word_blocks(text):
                    pairs.update((number[w], b) for b, w in zip([before, *block], block) if w in number)
                    before = block[-1] if block else before
                if len(pairs) > HELD:
                    yield pd.DataFrame(list(pairs), columns=["word", "before"])
                    pairs = set()
        if pairs:
            yield pd.DataFrame(list(pairs), columns=["word", "before"])

    pairs = labelled.select("text").mapInPandas(run, "word int, before string")
    counts = pairs.groupBy("word").agg(F.approx_count_distinct("before").alias("n"))
    return {words[r["word"]]: r["n"] for r in counts.collect()}  # at most one row per word with evidence


def train(labelled: DataFrame, discount: int = DISCOUNT) -> ToxicityModel:
    """Fit the two models on `labelled` (`text`, `toxic` 0 or 1, `fold` 0 to 3).

    Folds 0 to 2 give the counts, fold 3 the threshold with the best F1 among those that are
    right at least as often as wrong.  Without one, or without examples of both classes in
    either part, nothing is judged toxic.
    """
    learnt = labelled.where("fold < 3")
    counts = word_counts(learnt).transform(saved)
    evident = F.greatest("ordinary", "toxic") > discount
    sums = counts.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in {
        "ordinary": F.col("ordinary"), "toxic": F.col("toxic"), "spare_ordinary": F.least("ordinary", F.lit(discount)),
        "spare_toxic": F.least("toxic", F.lit(discount)), "rare": F.when(~evident, F.col("ordinary") + F.col("toxic"))}.items()]).first()
    if not sums["ordinary"] or not sums["toxic"]:
        return ToxicityModel()
    known = counts.where(evident).toPandas()
    follows = continuation_counts(learnt, known["word"].tolist())
    shared = known["word"].map(follows).fillna(0).to_numpy() + 0.5
    shared /= shared.sum() + sums["rare"]  # a rare word follows a new one each time
    likely = {k: (np.maximum(known[k] - discount, 0) + sums[f"spare_{k}"] * shared) / sums[k] for k in ("ordinary", "toxic")}
    ratios = dict(zip(known["word"], np.log(likely["toxic"] / likely["ordinary"])))
    other = float(np.log(sums["spare_toxic"] / sums["toxic"] * sums["ordinary"] / sums["spare_ordinary"]))

    excess = _excess(labelled, ToxicityModel(ratios, other))
    judged = labelled.where("fold = 3").select("toxic", F.floor((excess - LOW) * (BINS / (HIGH - LOW))).cast("int").alias("bin"))
    bins = np.zeros((2, BINS + 1))
    for r in judged.groupBy("toxic", "bin").count().collect():  # at most 2 x BINS rows
        bins[r["toxic"], min(max(r["bin"], 0), BINS)] += r["count"]
    if not bins.sum(axis=1).all():
        return ToxicityModel()
    caught = bins[:, ::-1].cumsum(axis=1)[:, ::-1]
    f1 = np.where(2 * caught[1] >= caught.sum(axis=0), 2 * caught[1] / (caught.sum(axis=0) + bins[1].sum()), 0)
    if not f1.any():
        return ToxicityModel()
    best = np.flatnonzero(f1 >= f1.max() - 1e-9)
    return ToxicityModel(ratios, other, LOW + float(best.mean()) * (HIGH - LOW) / BINS)


def _excess(docs: DataFrame, model: ToxicityModel) -> Column:
    """The log-likelihood ratio of the most toxic passage of `text`."""
    shared = docs.sparkSession.sparkContext.broadcast((model.ratios, model.other))

    @F.pandas_udf("double")
    def excess(texts: pd.Series) -> pd.Series:
        ratios = _Ratios(*shared.value)
        return pd.Series([_excess_of(text, ratios) for text in texts], dtype=float)

    return excess("text")


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """All columns of `docs`, `score` (0 to 1) and `predicted` (1 from 0.5 on).

    Null texts count as empty, and texts without words are never toxic.  Each row is judged
    by its text alone, so repeated rows get equal scores; columns of `docs` that are named
    like the two new ones are replaced.
    """
    value = 1 / (1 + F.exp(-SLOPE * (_excess(docs, model) - model.threshold)))
    return docs.withColumn("score", value).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def harmless(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of `docs`, unchanged, whose text is not predicted to be toxic."""
    return docs.where(_excess(docs, model) < model.threshold)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of all ids whose labels are kept for evaluation."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def labelled_documents(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """Training rows: labelled documents that are not held out, in four folds by id.

    Of more than `rows` labels, those with the lowest hash of their id are taken.  That
    bounds the ids sent to every task, so that texts are picked where they are read.
    """
    known = labels.where("toxic in (0, 1)").where(~held_out()).select("doc_id", "toxic")
    known = known.orderBy(F.xxhash64("doc_id")).limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select(
        "text", "toxic", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 - 1).alias("fold"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels that are not held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    model = train(labelled_documents(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))
    return score(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
