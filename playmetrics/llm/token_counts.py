"""Exact token counts of texts of any length.

A tokenizer needs many times the memory of the text it encodes, so huge texts are encoded
in overlapping chunks.  Two neighbours are spliced inside their overlap, at a place where
both begin a new word and where nothing to the left or right can change that.  If they
agree on no such place, as within one endless word, the left chunk is made longer and the
overlap wider, until they do or the text ends.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.llm.packing import WordEncoder, word_tokenizer

LIMIT = 2048
CHUNK = 1 << 15
OVERLAP = 1 << 9
LEARNT_WORDS = 200_000


@dataclass(frozen=True)
class Chunk:
    """Where words begin in text[begin:end], and how many tokens come before each."""

    begin: int
    end: int
    starts: np.ndarray
    before: np.ndarray
    tokens: int

    def tokens_before(self, place: int) -> int:
        return int(np.append(self.before, self.tokens)[np.searchsorted(self.starts, place)])


def is_stable(text: str, place: int) -> bool:
    """Whether the tokenizer treats what precedes `place` and what follows it independently.

    Not so where normalising may join characters (combining marks, Korean letters) and
    after an apostrophe, which may belong to the letters behind it.
    """
    sign = text[place]
    joins = unicodedata.category(sign)[0] == "M" or "ᄀ" <= sign <= "ᇿ"
    return not joins and text[place - 1] not in "'’"


class TokenCounter:
    """Count tokens with a `tokenizers` file that splits texts into words by a pattern."""

    def __init__(self, tokenizer_json: str, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.encoder = WordEncoder(tokenizer_json, LEARNT_WORDS)
        self.tokenizer = self.encoder.tokenizer
        self.chunk, self.overlap = chunk, overlap
        # A special string that is cut off at a chunk's end is not recognised there.
        self.margin = 1 + max((len(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()), default=0)

    def _encoded(self, text: str, begin: int, end: int) -> Chunk:
        found = self.tokenizer.encode(text[begin:end], add_special_tokens=False)
        offsets = np.array(found.offsets, np.int64).reshape(-1, 2)[:, 0] + begin
        words = np.array([-1 if w is None else w for w in found.word_ids], np.int64)
        first = np.flatnonzero(np.diff(words, prepend=-2) != 0)
        return Chunk(begin, end, offsets[first], first, len(offsets))

    def _splice(self, text: str, left: Chunk, right: Chunk, after: int) -> int | None:
        """A place in the overlap, behind `after`, where both chunks begin a word for good."""
        common = np.intersect1d(left.starts, right.starts)
        common = common[(common > max(after, right.begin)) & (common < left.end - self.margin)]
        return next((p for p in common.tolist() if is_stable(text, p)), None)

    def long_count(self, text: str) -> int:
        """Tokens of a text, of which two chunks are in memory at a time.

        `place` is the last splice: the tokens before it are in `total`, and `left` is
        right from there on.
        """
        left, place, total, overlap = self._encoded(text, 0, self.chunk), 0, 0, self.overlap
        while left.end < len(text):
            begin = max(left.begin + 1, left.end - overlap)
            right = self._encoded(text, begin, begin + max(self.chunk, 2 * overlap))
            found = self._splice(text, left, right, place)
            if found is None:
                overlap *= 4
                left = self._encoded(text, left.begin, left.end + overlap)
                continue
            total += left.tokens_before(found) - left.tokens_before(place)
            left, place, overlap = right, found, self.overlap
        return total + left.tokens - left.tokens_before(place)

    def counts(self, texts: list[str]) -> list[int]:
        """Texts that fit one chunk share the words learnt so far; the others are spliced."""
        short = iter(self.encoder.encode([t for t in texts if len(t) <= self.chunk]))
        return [len(next(short)) // 4 if len(t) <= self.chunk else self.long_count(t) for t in texts]


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = LIMIT, chunk: int = CHUNK,
                 overlap: int = OVERLAP) -> DataFrame:
    """Per row of `docs`: doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than `limit`).

    A null text counts as empty, with no tokens.  Repeated rows and null ids each keep a row
    of their own, other columns are left out, and an empty table gives no rows.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast({"spec": f.read()})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A worker process keeps its copy of the broadcast, and with it the words learnt in earlier tasks.
        counter = shared.value.setdefault((chunk, overlap), None) or TokenCounter(shared.value["spec"], chunk, overlap)
        shared.value[chunk, overlap] = counter
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": batch["n_bytes"], "n_tokens": counter.counts(list(batch["text"]))})

    text = F.coalesce("text", F.lit(""))
    kind = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text")).mapInPandas(
        run, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all `documents`, and which exceed a sequence of 2048 tokens."""
    return count_tokens(spark.read.parquet(f"{tables_dir}/documents.parquet"), word_tokenizer())
