"""Piece ids against the sentencepiece library, and Viterbi paths against all segmentations."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from playmetrics.llm import pieces


def model_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts() -> list[str]:
    rng = random.Random(13)
    signs = ["the", "ing", "tion", " ", "  ", "\n", "é", "ß", "中文", "🙂", ".", ",", "A", "x", "12", "\t", "Über", "'s"]
    return ["", " ", "\n\n", "a", "  two  spaces ", "x" * 300, *["".join(rng.choices(signs, k=rng.randrange(1, 60))) for _ in range(300)]]


def test_ids_equal_the_library(spark):
    library = SentencePieceProcessor(model_file=model_file())
    texts = [*odd_texts(), None]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    for r in pieces.encode(docs, model_file()).collect():
        text = texts[r["doc_id"]] or ""
        assert r["ids"] == library.encode(text), repr(text)
        assert r["decoded"] == text
    assert pieces.encode(docs.limit(0), model_file()).count() == 0


@pytest.mark.parametrize("seed", range(5))
def test_best_path_equals_all_segmentations(seed):
    rng = np.random.default_rng(seed)
    size, longest = 7, 4
    scores = np.where(rng.random((20, size, longest)) < 0.6, -rng.random((20, size, longest)) * 9, -np.inf)
    scores[:, :, 0] = -9.5
    ends = pieces.best_path(scores, np.full(20, size))
    for row, own in zip(scores, ends):
        def worth(cuts):
            return sum(row[a, b - a - 1] if b - a <= longest else -np.inf for a, b in itertools.pairwise(cuts))
        ways = [(0, *c, size) for n in range(size) for c in itertools.combinations(range(1, size), n)]
        chosen = (*np.flatnonzero(own > 0).tolist(), size)
        assert worth(chosen) == pytest.approx(max(map(worth, ways)))
