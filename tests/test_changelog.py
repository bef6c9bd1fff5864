"""One update per record, also for records that arrive in one micro-batch.  The plays,
customers and token lists are made up for the test."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta

import pytest

from playmetrics.functions.avro_codec import TEXT
from playmetrics.streaming import changelog
from playmetrics.streaming.sources import message_stream
from tests.test_streaming import T0, customer_msg, drain, play_msg, write_messages

NOW = {"availableNow": True}
START = int(T0.timestamp()) * 1000


def updates(spark, out: str, order=changelog.ORDER) -> list[tuple]:
    return [(r["key"], r["count"]) for r in changelog.read_updates(spark, out, order).collect()]


def run(records, tmp_path, order=changelog.ORDER) -> str:
    out = str(tmp_path / "out")
    for query in changelog.start_changelog(records, out, "changelog", order=order, checkpoint=str(tmp_path / "cp"), trigger=NOW):
        drain(query)
    return out


@pytest.mark.parametrize("plays, want", [
    ([(0, "My Hero"), (10_000, "My Hero")], [("My Hero", 0, 1), ("My Hero", 0, 2)]),
    ([(0, "Everlong"), (65_000, "Everlong")], [("Everlong", 0, 1), ("Everlong", 60_000, 1)]),
    ([(0, "Learn to fly"), (10_000, "The pretender")], [("Learn to fly", 0, 1), ("The pretender", 0, 1)]),
])
def test_window_updates_of_one_batch_come_one_by_one(spark, tmp_path, plays, want):
    src = str(tmp_path / "in")
    write_messages(src, "a", [play_msg(i, ms, title) for i, (ms, title) in enumerate(plays)])
    out = run(changelog.window_plays(message_stream(spark, src)), tmp_path)
    assert updates(spark, out) == [(f"{t}#{START + w}_{START + w + 60_000}", n) for t, w, n in want]


@pytest.mark.parametrize("inner", [False, True])
def test_country_updates(spark, tmp_path, inner):
    plays, changes = str(tmp_path / "plays"), str(tmp_path / "changes")
    write_messages(changes, "a", [customer_msg(0, 5, "customer1", "Belgium")])
    write_messages(plays, "a", [play_msg(i, ms, "My Hero", c) for i, (ms, c) in enumerate(
        [(0, "customer1"), (5, "customer1"), (6, "customer2"), (7, "customer1")])])
    out = run(changelog.country_plays(message_stream(spark, plays), message_stream(spark, changes), inner), tmp_path)
    want = [("unknown", 1), ("Belgium", 1), ("unknown", 2), ("Belgium", 2)]
    assert updates(spark, out) == [w for w in want if not inner or w[0] == "Belgium"]


def test_counts_go_on_over_batches_and_restarts(spark, tmp_path):
    src, order, want, seen = str(tmp_path / "in"), (*changelog.ORDER, "place"), [], Counter()
    for batch in range(3):
        lists = [["hello", "world", "world"], [], ["hello", f"only {batch}"]] * 2
        write_messages(src, f"part{batch}", [
            {"key": None, "value": TEXT.encode([(words,)]), "topic": "texts.avro", "partition": 0, "offset": 10 * batch + i,
             "timestamp": T0 + timedelta(seconds=10 * batch + i)} for i, words in enumerate(lists)])
        for word in (w for words in lists for w in words):
            seen[word] += 1
            want.append((word, seen[word]))
        out = run(changelog.token_occurrences(message_stream(spark, src)), tmp_path, order)
        assert updates(spark, out, order) == want
