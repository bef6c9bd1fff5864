"""Packing tokenised documents into fixed-length training sequences.

The packing rule is minimum bin slack: each sequence takes the combination of
available lengths that fills it best, found by a subset-sum over a bitset, and that
combination is then removed.  Only the number of pieces per length matters for the
choice, so the plan is made from a histogram of at most `capacity` counts: one
combination is applied as often as its lengths last.  Pieces then look up their place
by their rank among the pieces of equal length.
"""

from __future__ import annotations

import os
import re
import unicodedata
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmetrics.session import saved

CAPACITY = 2048
TEXTS_AT_ONCE = 1024  # texts whose ids a task holds together
GROUP = 1 << 21  # characters of text whose words are looked up together
SEPARATORS = "\x1c\x1d\x1e\x1f"  # white space for str.split, ordinary characters for the tokenizer
SIGNS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # without the apostrophe, which may belong to letters


class WordEncoder:
    """Encode whole texts with a tokenizer that never joins words across white space.

    The ids of a word do not depend on its neighbours, so each distinct word is encoded
    once and remembered, without the signs behind it: there are far fewer stems than words.
    Beyond `max_words`, only the half learnt first stays, as common words turn up early.
    Texts where splitting or lower-casing by Python could differ from the tokenizer's own
    rules go through the tokenizer whole.  Ids come as little-endian unsigned 32-bit bytes.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 150_000):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.max_words = max_words
        self.words: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def _raw(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _letters(self, words: list[str], block: int = 100) -> list[bytes]:
        """Ids of words made of letters alone, encoded in blocks and cut after each word end."""
        out = []
        blocks = [words[i:i + block] for i in range(0, len(words), block)]
        for part, found in zip(blocks, self._raw([" ".join(b) for b in blocks])):
            cuts = 4 * (np.flatnonzero(self.ends_word[np.frombuffer(found, "<u4")]) + 1)
            if len(cuts) == len(part):
                out += [found[a:b] for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist())]
            else:  # some sign that Python and the tokenizer class differently
                out += self._raw(part)
        return out

    def _learn(self, words: list[str]) -> None:
        letters, others = [w for w in words if w.isalpha()], [w for w in words if not w.isalpha()]
        self.words.update(zip(letters, self._letters(letters)))
        self.words.update(zip(others, self._raw(others)))

    def _spelt(self, words: pa.Array) -> pa.Array:
        """Ids of distinct words; ordinary signs behind a letter are tokens of their own."""
        stems = pc.ascii_rtrim(words, SIGNS)
        cut = pc.and_(pc.not_equal(stems, words), pc.utf8_is_alpha(pc.utf8_slice_codeunits(stems, -1)))
        behind = pc.replace_substring_regex(words.filter(cut), f"^.*[^{re.escape(SIGNS)}]", "")
        signs = pc.replace_with_mask(pa.repeat(pa.scalar("", words.type), len(words)), cut, behind)
        parts = pa.concat_arrays([pc.if_else(cut, stems, words), signs]).dictionary_encode()
        found = pa.array(map(self.words.get, parts.dictionary.to_pylist()), pa.large_binary())
        new = parts.dictionary.filter(found.is_null()).to_pylist()
        self._learn(new)
        found = pc.replace_with_mask(found, found.is_null(), pa.array(map(self.words.get, new), found.type))
        ids = found.take(parts.indices)
        if len(self.words) > self.max_words:
            self.words = dict(islice(self.words.items(), self.max_words // 2))
        return pc.binary_join_element_wise(ids[:len(words)], ids[len(words):], pa.scalar(b"", ids.type))

    def _joined(self, texts: list[str]) -> list[bytes]:
        """Ids of lower-case texts."""
        words = pc.utf8_split_whitespace(pa.array(texts, pa.large_string()))
        distinct = words.values.dictionary_encode()
        ids = self._spelt(distinct.dictionary).take(distinct.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[words.offsets.to_numpy()].tolist()
        data = memoryview(ids.buffers()[2] or b"")
        return [bytes(data[a:b]) for a, b in zip(ends, ends[1:])]

    def encode(self, texts: list[str]) -> list[bytes]:
        out, held, size = [b""] * len(texts), {}, 0

        def join() -> None:
            for i, ids in zip(held, self._joined([*held.values()])):
                out[i] = ids
            held.clear()

        for i, text in enumerate(texts):
            if "Σ" in text or "<|" in text or not unicodedata.is_normalized("NFC", text) or any(c in text for c in SEPARATORS):
                out[i] = self._raw([text])[0]
                continue
            held[i] = text.lower()
            size += len(text)
            if size > GROUP:
                join()
                size = 0
        if held:
            join()
        return out


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = 0) -> DataFrame:
    """Token ids of every document, `end_id` appended, in pieces of at most `capacity`.

    Columns: doc_id, piece (from 0), start (ids of the document before the piece),
    length, ids (binary, little-endian unsigned 32-bit).  A null text counts as empty
    and gives one piece holding `end_id` alone.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast({"spec": f.read()})
    last = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A worker process keeps its copy of the broadcast, and with it the words learnt in earlier tasks.
        encoder = shared.value.setdefault("encoder", None) or WordEncoder(shared.value["spec"])
        shared.value["encoder"] = encoder
        for batch in batches:
            for first in range(0, len(batch), TEXTS_AT_ONCE):
                doc_ids, texts = batch.slice(first, TEXTS_AT_ONCE).columns
                rows = []
                for row, ids in enumerate(encoder.encode([t or "" for t in texts.to_pylist()])):
                    ids += last
                    rows += [
                        (row, i, i * capacity, len(part) // 4, part)
                        for i, part in enumerate(ids[at:at + 4 * capacity] for at in range(0, len(ids), 4 * capacity))
                    ]
                row, *columns = zip(*rows)
                kinds = pa.int32(), pa.int64(), pa.int64(), pa.binary()
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(row)), *map(pa.array, columns, kinds)], ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids binary")


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The combination of available lengths whose sum comes closest to `room` from below."""
    reached, steps, full = 1, [], (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        if length > room:
            continue
        left, block = min(counts[length], room // length), 1
        while left:
            take = min(block, left)
            steps.append((reached, length, take))
            reached |= reached << (length * take) & full
            left, block = left - take, block * 2
        if reached >> room & 1:
            break
    at, chosen = reached.bit_length() - 1, {}
    for before, length, take in reversed(steps):
        if not before >> at & 1:
            at -= length * take
            chosen[length] = chosen.get(length, 0) + take
    return chosen


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Where the pieces of each length go: rows (length, first rank, per sequence, first sequence, offset).

    The largest length left opens each sequence.  Every step uses up some length to
    below what one more sequence would need, so there are few steps, however many pieces.
    """
    counts = {length: n for length, n in counts.items() if n}
    used, plan, sequence = dict.fromkeys(counts, 0), [], 0
    while counts:
        longest = max(counts)
        rest = counts | {longest: counts[longest] - 1}
        chosen = fullest({k: n for k, n in rest.items() if n}, capacity - longest)
        chosen[longest] = chosen.get(longest, 0) + 1
        times, offset = min(counts[k] // n for k, n in chosen.items()), 0
        for length, n in chosen.items():
            plan.append((length, used[length], n, sequence, offset))
            offset += length * n
            used[length] += n * times
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        sequence += times
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with columns doc_id, piece and length (1 to `capacity`).

    Sequences are filled without gaps from offset 0.  Other columns are kept; an empty
    table gives an empty result.  Ranks are counted in buckets of each length, about as
    many as there are pieces in a bucket, so one very common length is spread over tasks.
    """
    pieces = pieces.transform(saved)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    if counts and (min(counts) < 1 or max(counts) > capacity):
        raise ValueError(f"piece lengths must be between 1 and {capacity}")
    buckets = int(max(counts.values(), default=1) ** 0.5) + 1
    plan = pieces.sparkSession.sparkContext.broadcast(packing_plan(counts, capacity))

    bucketed = pieces.withColumn("_bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    firsts = bucketed.groupBy("length", "_bucket").count().select(
        "length", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    inner = Window.partitionBy("length", "_bucket").orderBy("doc_id", "piece")
    ranked = bucketed.withColumn("_rank", F.row_number().over(inner) - 1).join(firsts, ["length", "_bucket"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        steps = plan.value
        key = lambda a, b: (a << 50) + b
        row = steps[np.searchsorted(key(steps[:, 0], steps[:, 1]), key(length.to_numpy(), rank.to_numpy()), "right") - 1]
        turn, slot = np.divmod(rank.to_numpy() - row[:, 1], row[:, 2])
        return pd.DataFrame({"sequence_id": row[:, 3] + turn, "offset": row[:, 4] + slot * row[:, 0]})

    placed = ranked.withColumn("_at", place("length", F.col("_first") + F.col("_rank")))
    return placed.select(*pieces.columns, "_at.sequence_id", "_at.offset")


def word_tokenizer() -> str:
    """The word-level tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every document piece in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = token_pieces(spark.read.parquet(f"{tables_dir}/documents.parquet"), word_tokenizer())
    return pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
