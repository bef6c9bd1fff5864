"""Importance resampling against a plain Python version of its definition."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from playmetrics.llm.resampling import resample

SCHEMA = "doc_id long, text string, score string, n_words string"
VOCABULARY = ["Song", "song", "play", "écoute", "東京", "x1", "don't", "a_b", "TITLE", "77", "ÀB"]


def features(text: str | None, longest: int) -> tuple[int, list[int]]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) for r in runs]


def brute(docs, target, longest, buckets, percent, min_words):
    corpus, wanted = (Counter(f % buckets for t in texts for f in features(t, longest)[1]) for texts in ([t for _, t in docs], target))
    total, aim = sum(corpus.values()), sum(wanted.values())
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (total + buckets) / ((corpus[b] + 1) * (aim + buckets))))
    rows = []
    for i, text in docs:
        n_words, found = features(text, longest)
        weight = sum(gain(f % buckets) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        rows.append([i, len(found), weight, score, None, n_words])
    able = sorted((r for r in rows if r[5] >= min_words), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    for rank, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_brute_force(spark, longest):
    rng = random.Random(longest)
    docs = [(i, " ".join(rng.choices(VOCABULARY, k=rng.randrange(60)))) for i in range(300)]
    docs += [(500, None), (501, ""), (502, " .;"), (None, "song " * 30), (3, docs[3][1]), (503, "Song, play! " * 20_000)]
    target = [" ".join(rng.choices(VOCABULARY[:4], k=30)) for _ in range(20)] + [None, ""]
    table = spark.createDataFrame([(i, t, "x", "y") for i, t in docs], SCHEMA)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = resample(table, wanted, longest, buckets=50, percent=30, min_words=10)
    assert sorted((tuple(r) for r in found.collect()), key=str) == brute(docs, target, longest, 50, 30, 10)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(1, "one text " * 20, "", "")], SCHEMA)
    assert resample(empty, one).count() == 0
    assert [r["rank"] for r in resample(one, empty, percent=100).collect()] == [1]
