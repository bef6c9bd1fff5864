"""SentencePiece ids of whole texts from a relational lattice, and texts from ids.

Every new word is laid out as its substrings up to the longest piece (explode), which are
matched with the piece table by hash (equi-join); the matches of a word are its lattice.
A fold over all words at once then picks a path: unigram models take the best-scoring one
(Viterbi), byte-pair models merge the best-ranked neighbours first, as their ids require.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
BASE = 0x9E3779B97F4A7C15
NONE = -np.inf
BLOCK = 1 << 22  # characters of texts encoded together


class PieceTable:
    """Pieces, scores and ids of a model, ready to be joined and decoded."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        ids = range(source.get_piece_size())
        names = [source.id_to_piece(i) for i in ids]
        self.byte_ids = {int(n[3:5], 16): i for i, n in enumerate(names) if source.is_byte(i)}
        plain = [i for i in ids if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))]
        self.unknown = source.unk_id()
        self.longest = max(len(names[i]) for i in plain)
        self.hashes, order = np.unique([self._hash(names[i]) for i in plain], return_index=True)
        self.ids = np.array(plain, np.int32)[order]
        self.scores = np.array([source.get_score(i) for i in plain])[order]
        self.first = np.searchsorted(self.hashes, np.arange(1 << 20, dtype=np.uint64) << np.uint64(44))
        self.probes = int(np.diff(self.first, append=len(self.hashes)).max())
        self.hashes = np.append(self.hashes, np.uint64((1 << 64) - 1))  # so that every probe meets an entry
        self.merges = bool((np.diff([source.get_score(i) for i in plain if len(names[i]) > 1]) == -1).mean() > 0.9)
        self.joined = {pair for i in plain for pair in zip(names[i], names[i][1:])}
        joined = {c for pair in self.joined for c in pair}
        inner = {c for i in plain for c in names[i].lstrip(SPACE)}
        if SPACE in inner:
            raise ValueError("pieces that hold a space after other characters need whole texts")
        # Texts are cut before spaces and around characters that no longer piece holds.
        self.lines_join = "\n" in joined
        self.word = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if self.lines_join else f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
        self.texts = [b""] * len(names)
        for i in plain:
            self.texts[i] = names[i].replace(SPACE, " ").encode()
        for value, i in self.byte_ids.items():
            self.texts[i] = bytes([value])
        self.texts[self.unknown] = " ⁇ ".encode()

    @staticmethod
    def _hash(piece: str) -> np.uint64:
        value = 0
        for c in piece:
            value = (value * BASE + ord(c) + 1) % (1 << 64)
        return np.uint64(value * BASE % (1 << 64))  # spreads short pieces over the first bits

    def lattice(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece numbers (-1: none) and scores of all substrings: word x start x length - 1."""
        size = max(map(len, words))
        codes = np.array(words, f"<U{size}").view("<u4").reshape(len(words), size).astype(np.uint64)
        ids = np.full((len(words), size, min(size, self.longest)), -1, np.int32)
        scores = np.full(ids.shape, NONE)
        hashed = np.zeros((len(words), size), np.uint64)
        for n in range(ids.shape[2]):
            hashed = hashed[:, :size - n] * np.uint64(BASE) + codes[:, n:] + np.uint64(1)
            key = hashed * np.uint64(BASE)
            at = self.first[key >> np.uint64(44)]
            for _ in range(self.probes):
                at += self.hashes[at] < key
            word, start = np.nonzero((self.hashes[at] == key) & (codes[:, n:] > 0))
            ids[word, start, n] = self.ids[at[word, start]]
            scores[word, start, n] = self.scores[at[word, start]]
        return ids, scores


def merged_path(scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """End of the piece that starts at each place (-1: none), merging the best-scored neighbours first."""
    count, size, longest = scores.shape
    ends = np.where(np.arange(size + 1) < lengths[:, None], np.arange(1, size + 2), -1)
    live = np.arange(count)
    while len(live):
        own = ends[live]
        after = np.take_along_axis(np.pad(own, ((0, 0), (0, 1)), constant_values=-1), own, 1)[:, :size]
        width = after - np.arange(size)
        fits = (own[:, :size] > 0) & (after > 0) & (width <= longest)
        worth = np.where(fits, scores[live[:, None], np.arange(size), np.where(fits, width - 1, 0)], NONE)
        best = worth.argmax(1)
        row = np.flatnonzero(worth[np.arange(len(live)), best] > NONE)
        live, best = live[row], best[row]
        ends[live, own[row, best]] = -1
        ends[live, best] = after[row, best]
    return ends


def best_path(scores: np.ndarray, lengths: np.ndarray, missing: float = -1e6) -> np.ndarray:
    """The same for the path with the highest sum of scores; characters without a piece cost `missing`."""
    count, size, longest = scores.shape
    total = np.full((count, size + 1), NONE)
    total[:, 0] = 0
    back = np.zeros((count, size + 1), np.int64)
    for end in range(1, size + 1):
        for n in range(1, min(longest, end) + 1):
            score = scores[:, end - n, n - 1]
            way = total[:, end - n] + (np.where(score == NONE, missing, score) if n == 1 else score)
            better = way > total[:, end]
            total[better, end], back[better, end] = way[better], end - n
    ends, at, rows = np.full((count, size + 1), -1), lengths.copy(), np.arange(count)
    while (open_ := at > 0).any():
        start = back[rows[open_], at[open_]]
        ends[rows[open_], start] = at[open_]
        at[open_] = start
    return ends


class PieceEncoder:
    """Texts to ids and back; words already seen are remembered, up to `max_words`."""

    def __init__(self, model: bytes, max_words: int = 1_000_000):
        self.table = PieceTable(model)
        self.max_words = max_words
        self.words: dict[str, bytes] = {}

    @staticmethod
    def _parts(word: str) -> tuple[str, ...]:
        """What to look up for a word as `_split` names it."""
        if word[:1] == "\n":
            return ("\n", word[1:]) if len(word) > 1 else ("\n",)
        return (word[1:] if word[:1] == "\0" else word if word[:1] == SPACE else SPACE + word,)

    def _learn(self, words: set[str]) -> None:
        """Pieces of new words; a last sign that no piece joins to the one before it stands alone."""
        joined = self.table.joined
        parts = {word: self._parts(word) for word in words}
        wanted = {part for own in parts.values() for part in own}
        cut = {w: (w[:-1], w[-1]) for w in wanted if len(w) > 1 and (w[-2], w[-1]) not in joined}
        known = self._fold(wanted.difference(cut).union(*cut.values()))
        known.update({word: known[stem] + known[sign] for word, (stem, sign) in cut.items()})
        self.words.update({word: b"".join(map(known.__getitem__, own)) for word, own in parts.items()})

    def _fold(self, words: set[str]) -> dict[str, bytes]:
        """Ids of words from their lattices, those of like length folded together."""
        table, words, known = self.table, sorted(words, key=len), {}
        at = 0
        while at < len(words):
            stop = at + 1
            while stop < len(words) and len(words[stop]) <= len(words[at]) + 2 and (stop - at) * len(words[stop]) < 50_000:
                stop += 1
            part = words[at:stop]
            ids, scores = table.lattice(part)
            lengths = np.array([len(w) for w in part])
            ends = (merged_path if table.merges else best_path)(scores, lengths)
            row, start = np.nonzero(ends > 0)
            found = ids[row, start, ends[row, start] - start - 1]
            cuts = np.searchsorted(row, np.arange(len(part) + 1))
            lost = set(row[found < 0].tolist())
            for i, word in enumerate(part):
                own = found[cuts[i]:cuts[i + 1]]
                if i in lost:
                    own = np.array([x for s, p in zip(start[cuts[i]:cuts[i + 1]], own.tolist()) for x in ([p] if p >= 0 else self._spelled(word[s]))], np.int32)
                known[word] = own.tobytes()
            at = stop
        return known

    def _spelled(self, sign: str) -> list[int]:
        """A character without a piece, as its UTF-8 bytes where the model has them."""
        spelled = [self.table.byte_ids.get(b, self.table.unknown) for b in sign.encode("utf-8", "replace")]
        return [self.table.unknown] if self.table.unknown in spelled else spelled

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of some texts, whose new words are learnt together."""
        if len(self.words) > self.max_words:
            self.words = {}
        split = [self._split(text) if text else [] for text in texts]
        found = lambda: [np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32) for words in split]
        try:
            return found()
        except KeyError:
            self._learn(set().union(*split).difference(self.words))
            return found()

    def _split(self, text: str) -> list[str]:
        """Names of the parts of a text that no piece crosses.

        A plain name is a word with one space before it, and a line break in front of a
        name stands for itself.  Texts with other gaps are cut by pattern: their parts
        start with the model's sign for a space, or are named by a leading zero.
        """
        if "  " in text or text[0] == " " or "\0" in text or SPACE in text or self.table.lines_join:
            return [w if w[0] == SPACE else "\0" + w for w in self.table.word.findall(SPACE + text.replace(" ", SPACE))]
        return text.replace("\n", " \n").split(" ")

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.table.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


def encode(docs: DataFrame, model_file: str) -> DataFrame:
    """`doc_id`, `ids` (array of int) and `decoded` (the text made from the ids) of every row.

    Null and empty texts have no ids and decode to an empty text.  Only a text that holds
    the model's own sign for a space, or lone surrogates, decodes to another one.
    """
    with open(model_file, "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast({"model": f.read()})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A worker process keeps its copy of the broadcast, and with it the words learnt in earlier tasks.
        encoder = shared.value.setdefault("encoder", None) or PieceEncoder(shared.value["model"])
        shared.value["encoder"] = encoder
        for batch in batches:
            size = batch["text"].str.len().fillna(0).cumsum() // BLOCK
            for _, part in batch.groupby(size.to_numpy(), sort=False):
                ids = encoder.encode([t or "" for t in part["text"]])
                yield pd.DataFrame({"doc_id": part["doc_id"].to_numpy(), "ids": ids, "decoded": [encoder.decode(i) for i in ids]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(run, f"doc_id {kind}, ids array<int>, decoded string")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piece ids of every document, and the text decoded from them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).select(
        "doc_id", F.size("ids").alias("n_ids"), "ids", "decoded")
