"""Token counts against the tokenizer on whole texts, with chunks small enough to be spliced often."""

from __future__ import annotations

import random

import pytest
from tokenizers import Tokenizer

from playmetrics.llm.packing import word_tokenizer
from playmetrics.llm.token_counts import TokenCounter, count_tokens

SIGNS = ["it's", "l'été", "they'RE", "naïve", "ȩ́x", "각하", "가각", "東京都に住む。", "ภาษาไทย",
         "1984/12/31", "<|endoftext|>", "<|endof", "?!...", "👩‍👩‍👧", "Σας ΣΑΣ", "'", "''s", " ", "\t\n", " ", "\x1c"]


@pytest.fixture(scope="module")
def whole():
    tokenizer = Tokenizer.from_file(word_tokenizer())
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False).ids)


def test_spliced_counts_equal_whole_texts(whole):
    rng = random.Random(1)
    with open(word_tokenizer(), encoding="utf-8") as f:
        counter = TokenCounter(f.read(), chunk=100, overlap=20)
    texts = [rng.choice(["", " "]).join(rng.choices(SIGNS, k=rng.randrange(400))) for _ in range(150)]
    texts += ["a" * 5000, "a" * 3000 + " b " * 1000, "東" * 2000, "́" * 1500, " " * 900, "ab " * 33, "'" * 700]
    assert counter.counts(texts) == [whole(t) for t in texts]


def test_every_row_is_counted(spark, whole):
    long = "Some words of a very long text, it's said. " * 3000
    rows = [(1, None, 7), (1, None, 7), (2, "", 8), (None, "Ein Wort", 9), (3, "é" * 10, 1), (4, long, 2), (4, long, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    found = [tuple(r) for r in count_tokens(docs, word_tokenizer(), limit=2).collect()]
    want = [(i, len((t or "").encode()), whole(t), whole(t) > 2) for i, t, _ in rows]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert count_tokens(docs.limit(0), word_tokenizer()).count() == 0
