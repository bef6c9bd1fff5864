"""Streaming jobs as programs: started, stopped and started again.  Plays are made up for the test."""

from __future__ import annotations

import os
import signal
import subprocess
import sys
import threading
import time
from collections import Counter

import pytest

from playmetrics.streaming import changelog, runner
from tests.test_streaming import customer_msg, play_msg, published_counts, write_messages

TITLES = ["x", "y", "x", "z"]


def titles(counts: dict[str, int]) -> Counter:
    out = Counter()
    for key, n in counts.items():
        out[key.partition("#")[0]] += n
    return out


def wait_for(found, seconds: float = 90) -> None:
    until = time.monotonic() + seconds
    while not found():
        assert time.monotonic() < until, "no result in time"
        time.sleep(0.3)


def test_start_stop_and_restart_count_every_play_once(spark, tmp_path):
    topics = str(tmp_path / "topics")
    write_messages(f"{topics}/customers.avro", "a", [customer_msg(0, 0, "c1", "Spain")])
    names, seen = ["title_window_counts", "title_window_changelog", "country_counts_latest_customer"], []
    for part in range(2):
        write_messages(f"{topics}/plays.avro", f"part{part}", [play_msg(4 * part + i, 1000 * (4 * part + i), t) for i, t in enumerate(TITLES)])
        stop, total = threading.Event(), 4 * (part + 1)
        queries = runner.start_programs(names, runner.Topics(spark, topics), str(tmp_path / "out"), str(tmp_path / "cp"),
                                        trigger={"processingTime": "1 second"},
                                        tap=lambda folder, count, rows: seen.append((folder, count, len(rows))))
        watcher = threading.Thread(target=runner.run_until_stopped, args=(queries, stop))
        watcher.start()
        out = lambda name: str(tmp_path / "out" / name)
        wait_for(lambda: sum(count for folder, count, _ in seen if "changelog" in folder) == total)
        wait_for(lambda: os.path.isdir(out(names[0])) and titles(published_counts(spark, out(names[0]))).total() == total)
        wait_for(lambda: os.path.isdir(out(names[2])) and published_counts(spark, out(names[2])) == {"Spain": total})
        stop.set()
        watcher.join(120)
        assert not watcher.is_alive() and not any(q.isActive for q in queries)
    want = Counter(TITLES * 2)
    assert titles(published_counts(spark, out(names[0]))) == want
    updates = [(r["key"].partition("#")[0], r["count"]) for r in changelog.read_updates(spark, out(names[1])).collect()]
    assert sorted(updates) == sorted((t, n) for t in want for n in range(1, want[t] + 1))


def test_a_failing_tap_changes_nothing(spark, tmp_path):
    topics = str(tmp_path / "topics")
    write_messages(f"{topics}/plays.avro", "a", [play_msg(i, i, t) for i, t in enumerate(TITLES)])
    found = []
    for name, tap in {"plain": None, "tapped": lambda *_: 1 / 0}.items():
        queries = runner.start_programs(["title_window_counts"], runner.Topics(spark, topics), str(tmp_path / name), str(tmp_path / f"cp-{name}"),
                                        trigger={"availableNow": True}, tap=tap)
        runner.run_until_stopped(queries, threading.Event())
        found.append(published_counts(spark, str(tmp_path / name / "title_window_counts")))
    assert found[0] == found[1] and titles(found[0]) == Counter(TITLES)


def test_an_unknown_snapshot_stops_what_was_started(spark, tmp_path):
    write_messages(str(tmp_path / "plays.avro"), "a", [play_msg(0, 0, "x")])
    write_messages(str(tmp_path / "plays.json"), "a", [play_msg(0, 0, "x")])
    with pytest.raises(ValueError, match="snapshot"):
        runner.start_programs(["late_plays", "country_counts_snapshot"], runner.Topics(spark, str(tmp_path)), str(tmp_path / "out"), str(tmp_path / "cp"))
    assert not spark.streams.active


def test_the_program_ends_cleanly_on_a_signal(tmp_path):
    write_messages(str(tmp_path / "topics/plays.avro"), "a", [play_msg(i, i, t) for i, t in enumerate(TITLES)])
    command = [sys.executable, "-m", "playmetrics.streaming", "title_window_counts", "--topics", str(tmp_path / "topics"), "--out",
               str(tmp_path / "out"), "--checkpoints", str(tmp_path / "cp"), "--every", "1 second", "--tap", "--master", "local[2]"]
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    program = subprocess.Popen(command, cwd=root, stdout=subprocess.PIPE, text=True)
    shown = [program.stdout.readline() for _ in range(4)]
    program.send_signal(signal.SIGTERM)
    assert program.wait(120) == 0
    assert "3 rows" in shown[0] and any("x#" in line and "value=2" in line for line in shown[1:])
