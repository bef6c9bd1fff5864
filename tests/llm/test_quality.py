"""Quality measures against direct counts."""

from __future__ import annotations

import random
import re

from playmetrics.llm import quality


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    longest = max((n for n in range(5, len(words)) for i in range(len(words) - n)
                   if any(words[i:i + n] == words[j:j + n] for j in range(i + 1, len(words) - n + 1))), default=0)
    seen, dups = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dups += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dups, len(covered), longest


def test_measures_equal_direct_counts():
    rng = random.Random(11)
    texts = [None, "", " \n\t", "a", "a a a a a a a", "a b c\x1cd # <x>\nq\nq\n q\n\nq"]
    for _ in range(60):
        texts.append("".join(rng.choice(["ab", "c", "é#", "d"]) + rng.choice(" \n\t") for _ in range(rng.randrange(1, 45))))
    for text in texts:
        assert quality.measures(text) == brute(text), text


def test_verdicts(spark):
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(6))
    fresh = lambda n: " ".join(word() for _ in range(n))
    passage = fresh(50)
    texts = [None, fresh(9), fresh(2000), f"{fresh(900)} {passage} {fresh(900)} {passage}", "same old words again and " * 30]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, kept int")
    rows = {r["doc_id"]: (r["base_failed"], r["kept"]) for r in quality.quality(docs).collect()}
    assert rows == {0: (True, False), 1: (True, False), 2: (False, True), 3: (False, False), 4: (True, False)}
    assert quality.quality(docs.limit(0)).count() == 0
