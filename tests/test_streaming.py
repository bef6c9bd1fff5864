"""Streaming jobs: restarts from a checkpoint, emission modes, and the stateful
as-of enrichment.  Inputs are small message folders written by the tests; the
plays and customers in them are made up for the test."""

from __future__ import annotations

import os
import time
from collections import Counter
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playmetrics.functions.avro_codec import CUSTOMER, PLAYED
from playmetrics.plans import windows
from playmetrics.streaming import jobs
from playmetrics.streaming.sources import message_stream

T0 = datetime(2025, 3, 3, tzinfo=timezone.utc)
SCHEMA = pa.schema(
    [("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
     ("offset", pa.int64()), ("timestamp", pa.timestamp("us", tz="UTC"))]
)


def write_messages(folder: str, name: str, records: list[dict]) -> None:
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema=SCHEMA), os.path.join(folder, f"{name}.parquet"))


def play_msg(offset: int, ms: int, title: str, customer: str = "c1", topic: str = "plays.avro", partition: int = 0) -> dict:
    value = PLAYED.encode([(offset, customer, title, "artist", "album")])
    return {"key": None, "value": value, "topic": topic, "partition": partition, "offset": offset,
            "timestamp": T0 + timedelta(milliseconds=ms)}


def customer_msg(offset: int, ms: int, cid: str, country: str, name: str = "Niels") -> dict:
    return {"key": None, "value": CUSTOMER.encode([(name, cid, country)]), "topic": "customers.avro", "partition": 0,
            "offset": offset, "timestamp": T0 + timedelta(milliseconds=ms)}


def drain(query) -> None:
    query.awaitTermination(120)
    assert query.exception() is None


def published_counts(spark, path: str) -> dict:
    """Latest published count per key (the last batch wins)."""
    rows = spark.read.parquet(path).select(F.col("key").cast("string"), "value", "batch").collect()
    latest = {}
    for r in sorted(rows, key=lambda r: r["batch"]):
        latest[r["key"]] = int.from_bytes(bytes(r["value"]), "big", signed=True)
    return latest


def test_window_counts_restart_neither_loses_nor_repeats(spark, tmp_path):
    src, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    first = [play_msg(i, i * 7_000, f"t{i % 3}") for i in range(20)]
    write_messages(src, "part1", first)
    q = jobs.start_title_window_counts(message_stream(spark, src), out, checkpoint=cp, grace_ms=30 * 86_400_000,
                                       trigger={"availableNow": True})
    drain(q)
    second = [play_msg(20 + i, (20 + i) * 7_000, f"t{i % 3}") for i in range(20)]
    write_messages(src, "part2", second)
    q = jobs.start_title_window_counts(message_stream(spark, src), out, checkpoint=cp, grace_ms=30 * 86_400_000,
                                       trigger={"availableNow": True})
    drain(q)
    want = Counter()
    for m in first + second:
        ms = int((m["timestamp"] - datetime(1970, 1, 1, tzinfo=timezone.utc)).total_seconds() * 1000)
        w = ms - ms % 60_000
        want[f"t{m['offset'] % 3 if m['offset'] < 20 else (m['offset'] - 20) % 3}#{w}_{w + 60_000}"] += 1
    assert published_counts(spark, out) == dict(want)


def test_country_counts_follow_arrival_order(spark, tmp_path):
    """Known customer gives the country; a play before its customer arrives stays unknown."""
    plays, changes, out, cp = (str(tmp_path / n) for n in ("plays", "changes", "out", "cp"))
    write_messages(changes, "c1", [customer_msg(0, 0, "customer1", "Belgium")])
    write_messages(plays, "p1", [play_msg(0, 0, "My Hero", "customer1"), play_msg(1, 0, "My Hero", "customer2")])

    def run():
        q = jobs.start_country_counts_latest_customer(
            message_stream(spark, plays), message_stream(spark, changes), out, checkpoint=cp, trigger={"availableNow": True}
        )
        drain(q)

    run()
    assert published_counts(spark, out) == {"Belgium": 1, "unknown": 1}
    # customer2 arrives only now; the earlier play is not revised, a new one sees it
    write_messages(changes, "c2", [customer_msg(1, 0, "customer2", "Spain")])
    write_messages(plays, "p2", [play_msg(2, 5, "My Hero", "customer2")])
    run()
    assert published_counts(spark, out) == {"Belgium": 1, "unknown": 1, "Spain": 1}


def test_token_counts_stream_equals_batch_counts(spark, tmp_path):
    from playmetrics.functions.avro_codec import TEXT

    src, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    lists = [["hello", "world", "world"], ["hello", "world", "world"]]
    recs = [{"key": None, "value": TEXT.encode([(lst,)]), "topic": "texts.avro", "partition": 0, "offset": i,
             "timestamp": T0} for i, lst in enumerate(lists)]
    write_messages(src, "a", recs[:1])
    drain(jobs.start_token_counts(message_stream(spark, src), out, checkpoint=cp, trigger={"availableNow": True}))
    write_messages(src, "b", recs[1:])
    drain(jobs.start_token_counts(message_stream(spark, src), out, checkpoint=cp, trigger={"availableNow": True}))
    assert published_counts(spark, out) == {"hello": 2, "world": 4}


def test_snapshot_country_counts_complete_mode(spark, tmp_path):
    src, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    msgs = [{"key": None, "value": v, "topic": "plays.json", "partition": 0, "offset": i, "timestamp": T0}
            for i, v in enumerate([b'{"customerId":"1","title":"a"}', b'{"customerId":" 01 "}', b'{"customerId":"0"}',
                                   b'{"customerId":"customer1"}', None, b"oops"])]
    write_messages(src, "a", msgs)
    snap = spark.createDataFrame([(1, "Belgium", "Niels")], "id long, country string, name string")
    drain(jobs.start_country_counts_snapshot(message_stream(spark, src), snap, out, checkpoint=cp,
                                             trigger={"availableNow": True}))
    got = {r["country"]: r["plays"] for r in spark.read.parquet(out).collect()}
    assert got == {"Belgium": 2, "unknown": 4}


def test_closed_windows_are_emitted_once(spark, tmp_path):
    """Batches [0 s, 10 s] [200 s] [20 s] [30 s], one-minute window and delay.

    The 200 s batch moves the watermark to 140 s, which closes [0, 60) with its
    two plays; the plays at 20 s and 30 s arrive after it closed and are
    dropped.  The window is published once, and [180, 240) stays open."""
    src, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")

    def json_msg(offset, sec):
        return {"key": None, "value": b'{"title":"a"}', "topic": "plays.json", "partition": 0, "offset": offset,
                "timestamp": T0 + timedelta(seconds=sec)}

    batches = [[json_msg(0, 0), json_msg(1, 10)], [json_msg(2, 200)], [json_msg(3, 20)], [json_msg(4, 30)]]
    for i, b in enumerate(batches):
        write_messages(src, f"b{i}", b)
        drain(jobs.start_title_minute_counts_closed(message_stream(spark, src), out, checkpoint=cp,
                                                    trigger={"availableNow": True}))
    rows = spark.read.parquet(out).select(F.col("key").cast("string"), "value").collect()
    assert sorted((r[0], r[1]) for r in rows) == [("a", "2")]


def test_json_ingest_reports_unparsed_rows(spark, tmp_path):
    src = str(tmp_path / "in")
    msgs = [{"key": None, "value": v, "topic": "plays.json", "partition": 0, "offset": i, "timestamp": T0}
            for i, v in enumerate([b'{"title":"a"}', b"oops", b"[1]", None])]
    write_messages(src, "a", msgs)
    out = str(tmp_path / "out")
    q = jobs.start(jobs.json_ingest_stream(message_stream(spark, src)), "json_ingest_test", "append",
                   jobs.FolderSink(out), checkpoint=str(tmp_path / "cp"), trigger={"availableNow": True})
    drain(q)
    metrics = [p["observedMetrics"]["json_ingest"] for p in q.recentProgress if p.get("observedMetrics")]
    assert metrics and metrics[0]["rows"] == 4 and metrics[0]["unparsed"] == 3
    assert spark.read.parquet(out).count() == 4


def test_avro_ingest_fail_fast(spark, tmp_path):
    src = str(tmp_path / "in")
    good = play_msg(0, 0, "x")
    bad = dict(play_msg(1, 0, "y"), value=play_msg(1, 0, "y")["value"][:-5])  # deliberately truncated for the test
    write_messages(src, "a", [good, bad])
    q = jobs.start_avro_ingest(message_stream(spark, src), "Played", str(tmp_path / "t"), str(tmp_path / "q"), "ingest_ok",
                               checkpoint=str(tmp_path / "cp1"), trigger={"availableNow": True})
    drain(q)
    assert spark.read.parquet(str(tmp_path / "t")).count() == 1
    assert [r["reason"] for r in spark.read.parquet(str(tmp_path / "q")).collect()] == ["malformed"]
    q = jobs.start_avro_ingest(message_stream(spark, src), "Played", str(tmp_path / "t2"), str(tmp_path / "q2"),
                               "ingest_strict", fail_fast=True, checkpoint=str(tmp_path / "cp2"),
                               trigger={"availableNow": True})
    with pytest.raises(Exception):
        q.awaitTermination(120)


def test_stream_window_counts_match_batch(spark, tmp_path):
    """The whole Avro play topic as one stream gives the batch recount (no plays
    are older than a 30-day grace)."""
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    q = jobs.start_title_window_counts(message_stream(spark, data, "play_avro_messages.parquet"), out, checkpoint=cp,
                                       grace_ms=30 * 86_400_000, trigger={"availableNow": True})
    drain(q)
    batch = {r["key"]: r["plays"] for r in windows.title_window_counts_all(spark, data).collect()}
    assert published_counts(spark, out) == batch


def test_batch_jobs_write_tables(spark, tmp_path):
    from playmetrics.plans import jobs
    from playmetrics.plans.customers import customer_snapshot_merge
    from playmetrics.sinks.tables import current_version, read_current

    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    m = jobs.ingest_avro_topic(spark, data, "play_avro_messages", str(tmp_path / "plays"), str(tmp_path / "q"))
    assert spark.read.parquet(str(tmp_path / "plays")).count() == m["decoded"]
    assert spark.read.parquet(str(tmp_path / "q")).where("raw IS NOT NULL OR reason = 'null'").count() == sum(
        v for k, v in m.items() if k in ("null", "malformed"))
    jobs.publish_title_window_counts(spark, data, str(tmp_path / "counts"), str(tmp_path / "late"))
    assert spark.read.parquet(str(tmp_path / "counts")).count() > 0
    root = str(tmp_path / "snapshot")
    assert jobs.merge_changes_into_snapshot(spark, data, root) == 1
    first = Counter(tuple(r) for r in read_current(spark, root).collect())
    assert first == Counter(tuple(r) for r in customer_snapshot_merge(spark, data).collect())
    assert jobs.merge_changes_into_snapshot(spark, data, root) == 2 and current_version(spark, root) == 2
    assert Counter(tuple(r) for r in read_current(spark, root).collect()) == first


def test_latest_customer_and_topic_scan_resume(spark, tmp_path):
    src = str(tmp_path / "changes")
    write_messages(src, "a", [customer_msg(0, 0, "1", "Belgium"), customer_msg(1, 5, "2", "Spain")])
    out, cp = str(tmp_path / "latest"), str(tmp_path / "cp")
    drain(jobs.start_latest_customer(message_stream(spark, src), out, checkpoint=cp, trigger={"availableNow": True}))
    write_messages(src, "b", [customer_msg(2, 9, "1", "France"), customer_msg(3, 1, "2", "Italy")])
    drain(jobs.start_latest_customer(message_stream(spark, src), out, checkpoint=cp, trigger={"availableNow": True}))
    got = {r["id"]: r["country"] for r in jobs.read_latest_customers(spark, out).collect()}
    assert got == {"1": "France", "2": "Spain"}  # the Italy change is older than the Spain one

    scan, scp = str(tmp_path / "scan"), str(tmp_path / "scp")
    drain(jobs.start_topic_scan(message_stream(spark, src), scan, starts={0: 1}, checkpoint=scp, trigger={"availableNow": True}))
    write_messages(src, "c", [customer_msg(4, 12, "3", "Peru")])
    drain(jobs.start_topic_scan(message_stream(spark, src), scan, starts={0: 1}, checkpoint=scp, trigger={"availableNow": True}))
    assert sorted(r["offset"] for r in spark.read.parquet(scan).collect()) == [1, 2, 3, 4]


def test_console_sink_and_json_snapshot(spark, tmp_path):
    from playmetrics.sources.snapshot import read_snapshot_json

    path = tmp_path / "customers.json"
    path.write_text('{"id":1,"country":"Belgium","name":"Niels"}\n{"id":2,"country":null,"name":"Ann"}\n'
                    '{"id":3,"country":5}\n\n{"id":4,"coun\n{"id":"5"}\n')
    snap = read_snapshot_json(spark, str(path))
    assert [tuple(r) for r in snap.orderBy("id").collect()] == [(1, "Belgium", "Niels"), (2, None, "Ann"), (3, None, None)]
    src = str(tmp_path / "in")
    write_messages(src, "a", [{"key": None, "value": b'{"customerId":"1"}', "topic": "plays.json", "partition": 0,
                               "offset": 0, "timestamp": T0}])
    q = jobs.start_console(jobs.snapshot_country_counts(message_stream(spark, src), snap), "console_test", "complete",
                           checkpoint=str(tmp_path / "cp"), trigger={"availableNow": True})
    drain(q)
    assert q.lastProgress["numInputRows"] == 1


_split_runs = iter(range(10**6))


@settings(max_examples=3, deadline=None)
@given(st.lists(st.integers(1, 39), min_size=1, max_size=3, unique=True))
def test_any_split_into_micro_batches_gives_batch_counts(spark, tmp_path_factory, cuts):
    """However an ordered log is cut into micro-batches, with nothing beyond the
    watermark, the last published counts equal the batch counts."""
    run = next(_split_runs)
    base = tmp_path_factory.mktemp(f"split{run}")
    src, out, cp = str(base / "in"), str(base / "out"), str(base / "cp")
    plays = [play_msg(i, i * 13_000, f"t{i % 4}") for i in range(40)]
    bounds = [0, *sorted(cuts), len(plays)]
    for n, (a, b) in enumerate(zip(bounds, bounds[1:])):
        write_messages(src, f"f{n:03d}", plays[a:b])
    q = jobs.start_title_window_counts(message_stream(spark, src, max_files_per_trigger=1), out, checkpoint=cp,
                                       grace_ms=30 * 86_400_000, trigger={"availableNow": True})
    drain(q)
    want = Counter()
    for i in range(40):
        ms = int((T0 - datetime(1970, 1, 1, tzinfo=timezone.utc)).total_seconds() * 1000) + i * 13_000
        w = ms - ms % 60_000
        want[f"t{i % 4}#{w}_{w + 60_000}"] += 1
    assert published_counts(spark, out) == dict(want)


def test_json_ingest_job_metrics(spark, tmp_path):
    from playmetrics.plans import jobs as batch_jobs

    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    m = batch_jobs.ingest_json_topic(spark, data, str(tmp_path / "plays"))
    rows = pq.read_table(os.path.join(data, "play_json_messages.parquet")).num_rows
    assert m["rows"] == rows == spark.read.parquet(str(tmp_path / "plays")).count()
    assert 0 < m["unparsed"] < rows


@pytest.mark.parametrize(
    "plays, updates",
    [
        ([("My Hero", 0), ("My Hero", 10_000)], [("My Hero#0_60000", 1), ("My Hero#0_60000", 2)]),
        ([("Everlong", 0), ("Everlong", 65_000)], [("Everlong#0_60000", 1), ("Everlong#60000_120000", 1)]),
        ([("Learn to fly", 0), ("The pretender", 10_000)], [("Learn to fly#0_60000", 1), ("The pretender#0_60000", 1)]),
    ],
)
def test_window_updates_one_play_per_batch(spark, tmp_path, plays, updates):
    """With one play per micro-batch, the published updates are the per-play changelog."""
    src, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    for i, (title, ms) in enumerate(plays):
        rec = play_msg(i, 0, title)
        rec["timestamp"] = epoch + timedelta(milliseconds=ms)
        write_messages(src, f"p{i}", [rec])
    drain(jobs.start_title_window_counts(message_stream(spark, src, max_files_per_trigger=1), out, checkpoint=cp,
                                         trigger={"availableNow": True}))
    rows = spark.read.parquet(out).select(F.col("key").cast("string"), "value", "batch").collect()
    got = [(r[0], int.from_bytes(bytes(r[1]), "big")) for r in sorted(rows, key=lambda r: r["batch"])]
    assert got == updates


def test_known_customer_counts_drop_unknown_plays(spark, tmp_path):
    plays, changes, out, cp = (str(tmp_path / n) for n in ("plays", "changes", "out", "cp"))
    write_messages(changes, "c1", [customer_msg(0, 0, "customer1", "Belgium")])
    write_messages(plays, "p1", [play_msg(0, 0, "My Hero", "customer1"), play_msg(1, 0, "My Hero", "customer2")])
    q = jobs.start_country_counts_latest_customer(message_stream(spark, plays), message_stream(spark, changes), out,
                                                  inner=True, checkpoint=cp, trigger={"availableNow": True})
    drain(q)
    assert published_counts(spark, out) == {"Belgium": 1}


def test_command_line_runner(tmp_path):
    from playmetrics.__main__ import main

    out = str(tmp_path / "counts")
    main(["country_counts_snapshot", os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "--out", out])
    assert pq.read_table(out).num_rows > 0


def test_per_partition_stream_time_matches_batch(spark, tmp_path):
    """Fed in offset order, the per-partition streaming count equals the batch
    count with its one-day grace, including the plays it drops."""
    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    table = pq.read_table(os.path.join(data, "play_avro_messages.parquet")).sort_by([("offset", "ascending")])
    src = str(tmp_path / "in")
    os.makedirs(src)
    n = table.num_rows
    for i, a in enumerate(range(0, n, n // 3 + 1)):
        pq.write_table(table.slice(a, n // 3 + 1), os.path.join(src, f"part{i}.parquet"))
        os.utime(os.path.join(src, f"part{i}.parquet"), (1_700_000_000 + i,) * 2)  # files written at once may share a time
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")
    drain(jobs.start_title_window_counts(message_stream(spark, src, max_files_per_trigger=1), out, checkpoint=cp,
                                         per_partition=True, trigger={"availableNow": True}))
    batch = {r["key"]: r["plays"] for r in windows.title_window_counts(spark, data).collect()}
    assert published_counts(spark, out) == batch
    late_out = str(tmp_path / "late")
    drain(jobs.start_late_plays(message_stream(spark, src, max_files_per_trigger=1), late_out,
                                checkpoint=str(tmp_path / "cp_late"), trigger={"availableNow": True}))
    got = sorted(tuple(r) for r in spark.read.parquet(late_out).select("partition", "offset", "record", "lateness_ms").collect())
    want = sorted(tuple(r) for r in windows.late_plays(spark, data).select("partition", "offset", "record", "lateness_ms").collect())
    assert got == want and want


def test_single_batch_emits_only_closed_window(spark, tmp_path):
    """One batch [0 s, 120 s] with a one-minute window and delay: only [0, 60) closes."""
    src, out, cp = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "cp")
    msgs = [{"key": None, "value": b'{"title":"a"}', "topic": "plays.json", "partition": 0, "offset": i,
             "timestamp": T0 + timedelta(seconds=s)} for i, s in enumerate([0, 120])]
    write_messages(src, "a", msgs)
    drain(jobs.start_title_minute_counts_closed(message_stream(spark, src), out, checkpoint=cp, trigger={"availableNow": True}))
    rows = spark.read.parquet(out).select(F.col("key").cast("string"), "value").collect()
    assert [(r[0], r[1]) for r in rows] == [("a", "1")]


def test_stream_as_of_equals_batch_when_changes_come_first(spark, tmp_path):
    """With every customer change in state before the plays arrive, the
    streaming enrichment gives the batch as-of country counts."""
    from playmetrics.plans import countries

    data = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plays, changes = str(tmp_path / "plays"), str(tmp_path / "changes")
    os.makedirs(plays)
    os.makedirs(changes)
    pq.write_table(pq.read_table(os.path.join(data, "customer_avro_messages.parquet")), os.path.join(changes, "c.parquet"))
    out, cp = str(tmp_path / "out"), str(tmp_path / "cp")

    def run():
        drain(jobs.start_country_counts_latest_customer(message_stream(spark, plays), message_stream(spark, changes), out,
                                                        checkpoint=cp, trigger={"availableNow": True}))

    run()
    pq.write_table(pq.read_table(os.path.join(data, "play_avro_messages.parquet")), os.path.join(plays, "p.parquet"))
    run()
    batch = {r["country"]: r["plays"] for r in countries.country_counts_latest_customer(spark, data).collect()}
    assert published_counts(spark, out) == batch


def test_processing_time_windows_close_after_their_minute(spark, tmp_path):
    """Two plays handled in one trigger are counted in the minute of that trigger, once it has passed."""
    from playmetrics.plans.windows import title_minute_counts_processing_time

    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    message = lambda offset: {"key": None, "value": b'{"title":"a"}', "topic": "plays.json", "partition": 0, "offset": offset, "timestamp": T0}
    write_messages(src, "play_json_messages", [message(0), message(1)])
    before = datetime.now(timezone.utc).replace(second=0, microsecond=0)
    rows = title_minute_counts_processing_time(spark, src).collect()
    assert [(r["title"], r["plays"]) for r in rows] == [("a", 2)]
    assert before <= rows[0]["window_start"].astimezone(timezone.utc) <= datetime.now(timezone.utc)
    q = jobs.start_title_minute_counts_processing_time(
        message_stream(spark, src), out, size_ms=500, delay_ms=0, checkpoint=str(tmp_path / "cp"), trigger={"processingTime": "300 milliseconds"})
    try:
        for offset in range(2, 40):
            q.processAllAvailable()
            published = [r for r in spark.read.parquet(out).collect()] if os.path.exists(out) else []
            if published:
                break
            write_messages(src, f"later-{offset}", [message(offset)])
            time.sleep(0.6)
    finally:
        q.stop()
    assert (bytes(published[0]["key"]), published[0]["value"]) == (b"a", "2")


def test_failed_batch_is_written_on_restart(spark, tmp_path):
    """A batch that failed halfway is written by the replay, and a finished one isn't written again."""
    src, out, broken = str(tmp_path / "in"), str(tmp_path / "out"), tmp_path / "broken"
    write_messages(src, "a", [play_msg(i, i, "a") for i in range(5)])
    broken.touch()

    @F.udf("long")
    def checked(offset):
        if offset == 3 and broken.exists():
            raise ValueError("made to fail")
        return offset

    def run():
        sink = jobs.FolderSink(out, lambda b: b.repartition(5).withColumn("offset", checked("offset")))
        q = jobs.start(message_stream(spark, src), "failing", "append", sink, checkpoint=str(tmp_path / "cp"), trigger={"availableNow": True})
        q.awaitTermination(120)

    with pytest.raises(Exception, match="made to fail"):
        run()
    broken.unlink()
    run()
    write_messages(src, "b", [play_msg(5, 5, "a")])
    run()
    assert sorted(r["offset"] for r in spark.read.parquet(out).collect()) == [0, 1, 2, 3, 4, 5]
    with pytest.raises(FileExistsError, match="new folder"):
        jobs.start(message_stream(spark, src), "other", "append", jobs.FolderSink(out), checkpoint=str(tmp_path / "cp2"))


def test_failed_version_does_not_block_the_next(spark, tmp_path):
    from playmetrics.sinks.tables import read_current, write_version

    root = str(tmp_path / "table")
    with pytest.raises(Exception):
        write_version(spark.range(3).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")), root)
    assert write_version(spark.range(3), root) == 1
    assert write_version(spark.range(4), root) == 2
    assert read_current(spark, root).count() == 4


def test_scan_from_latest_delivers_what_arrives_later(spark, tmp_path):
    src, out = str(tmp_path / "in"), str(tmp_path / "out")
    write_messages(src, "a", [play_msg(i, i, "a") for i in range(3)])

    def run():
        drain(jobs.start_topic_scan(message_stream(spark, src), out, {0: "latest"}, existing=spark.read.parquet(src),
                                    checkpoint=str(tmp_path / "cp"), trigger={"availableNow": True}))
        return sorted((r["partition"], r["offset"]) for r in spark.read.parquet(out).collect())

    assert run() == []
    write_messages(src, "b", [play_msg(i, i, "b") for i in (3, 4)] + [play_msg(0, 9, "b", partition=1)])
    assert run() == [(0, 3), (0, 4), (1, 0)]
    write_messages(src, "c", [play_msg(5, 5, "c")])
    assert run() == [(0, 3), (0, 4), (0, 5), (1, 0)]


def test_changes_in_state_serve_a_customer_with_most_plays(spark, tmp_path):
    """Three batches of made-up changes and plays; each play sees the changes that have arrived by its batch."""
    change, play = "id string, name string, country string", "customerId string, title string, artist string"
    place = "partition int, offset long, record int, ts timestamp"
    at = lambda second: datetime(2025, 3, 1, tzinfo=timezone.utc) + timedelta(seconds=second)
    changes = [[("hot", "A", "BE", 0, 1, 0, at(100)), ("b", None, None, 0, 2, 0, at(5))], [],
               [("hot", "A", None, 0, 3, 0, at(50)), ("hot", "B", "NL", 0, 5, 0, at(100)), ("hot", "C", "FR", 0, 4, 0, at(100))]]
    plays = [[("hot" if i % 7 else ["b", "new", None][i % 3], f"t{i}", None, 1, 1000 * batch + i, 0, at(i)) for i in range(150)] for batch in range(3)]
    known, want = [], []
    for arrived, played in zip(changes, plays):
        known += arrived
        for customer, title, _, _, offset, _, ts in played:
            fits = [c for c in known if c[0] == customer and c[6] <= ts]
            last = max(fits, key=lambda c: (c[6], *c[3:6]), default=None)
            want.append((offset, customer, title, *((last[2], last[1], True) if last else ("unknown", "unknown", False))))
    for batch, (arrived, played) in enumerate(zip(changes, plays)):
        spark.createDataFrame(arrived, f"{change}, {place}").coalesce(1).write.mode("append").parquet(f"{tmp_path}/changes")
        spark.createDataFrame(played, f"{play}, {place}").coalesce(1).write.mode("append").parquet(f"{tmp_path}/plays")
        read = lambda name, schema: spark.readStream.schema(f"{schema}, {place}").parquet(f"{tmp_path}/{name}")
        enriched = jobs.enrich_as_of_stream(read("plays", play), read("changes", change), spread=3)
        drain(jobs.start(enriched, f"hot_customer_{batch}", "append", jobs.FolderSink(f"{tmp_path}/out"), checkpoint=f"{tmp_path}/cp", trigger={"availableNow": True}))
    found = jobs.read_batches(spark, f"{tmp_path}/out").select("offset", "customerId", "title", "country", "customerName", "matched")
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == want
