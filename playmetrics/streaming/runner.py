"""Running streaming jobs as a program: start several, watch them, stop them cleanly."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playmetrics.session import checkpoint_root
from playmetrics.sources.snapshot import read_snapshot_json
from playmetrics.streaming import changelog, jobs
from playmetrics.streaming.sources import kafka_stream, message_stream


@dataclass(frozen=True)
class Topics:
    """Where the topics come from: a folder with a subfolder per topic, or Kafka servers."""

    spark: SparkSession
    folder: str | None = None
    kafka: str | None = None
    snapshot: str | None = None
    max_files: int | None = None

    def read(self, topic: str) -> DataFrame:
        if self.kafka:
            return kafka_stream(self.spark, self.kafka, topic)
        return message_stream(self.spark, f"{self.folder}/{topic}", max_files_per_trigger=self.max_files)

    def customers(self) -> DataFrame:
        if not self.snapshot:
            raise ValueError("this job needs the customer snapshot, a file of JSON lines")
        return read_snapshot_json(self.spark, self.snapshot)


PLAYS, JSON_PLAYS, CUSTOMERS, TEXTS = "plays.avro", "plays.json", "customers.avro", "texts.avro"

#: Each job starts its queries from the topics, an output folder and the options of ``jobs.start``.
PROGRAMS: dict[str, Callable[..., StreamingQuery | list[StreamingQuery]]] = {
    "title_window_counts": lambda t, out, **kw: jobs.start_title_window_counts(t.read(PLAYS), out, **kw),
    "title_window_changelog": lambda t, out, **kw: changelog.start_changelog(
        changelog.window_plays(t.read(PLAYS)), out, "title_window_changelog", **kw),
    "late_plays": lambda t, out, **kw: jobs.start_late_plays(t.read(PLAYS), out, **kw),
    "title_minute_counts_closed": lambda t, out, **kw: jobs.start_title_minute_counts_closed(t.read(JSON_PLAYS), out, **kw),
    "title_minute_counts_processing_time": lambda t, out, **kw: jobs.start_title_minute_counts_processing_time(t.read(JSON_PLAYS), out, **kw),
    "country_counts_snapshot": lambda t, out, **kw: jobs.start_country_counts_snapshot(t.read(JSON_PLAYS), t.customers(), out, **kw),
    "country_counts_latest_customer": lambda t, out, **kw: jobs.start_country_counts_latest_customer(t.read(PLAYS), t.read(CUSTOMERS), out, **kw),
    "country_counts_known_customers": lambda t, out, **kw: jobs.start_country_counts_latest_customer(
        t.read(PLAYS), t.read(CUSTOMERS), out, name="country_counts_known_customers", inner=True, **kw),
    "country_counts_changelog": lambda t, out, **kw: changelog.start_changelog(
        changelog.country_plays(t.read(PLAYS), t.read(CUSTOMERS)), out, "country_counts_changelog", **kw),
    "latest_customer": lambda t, out, **kw: jobs.start_latest_customer(t.read(CUSTOMERS), out, **kw),
    "token_counts": lambda t, out, **kw: jobs.start_token_counts(t.read(TEXTS), out, **kw),
    "token_counts_changelog": lambda t, out, **kw: changelog.start_changelog(
        changelog.token_occurrences(t.read(TEXTS)), out, "token_counts_changelog", order=(*changelog.ORDER, "place"), **kw),
}


def start_programs(names: Sequence[str], topics: Topics, out: str, checkpoints: str | None = None, **kw) -> list[StreamingQuery]:
    """Start jobs by name, each with a folder of its own name under ``out`` and under
    ``checkpoints`` (by default the session's checkpoint folder).

    If one can't start, those already running are stopped.
    """
    started: list[StreamingQuery] = []
    checkpoints = checkpoints or checkpoint_root(topics.spark)
    try:
        for name in names:
            found = PROGRAMS[name](topics, f"{out.rstrip('/')}/{name}", checkpoint=f"{checkpoints}/{name}", **kw)
            started += found if isinstance(found, list) else [found]
    except BaseException:
        for query in started:
            query.stop()
        raise
    return started


def stop_after_batch(query: StreamingQuery, timeout_s: float = 100.0) -> None:
    """Let the batch at hand finish, then stop.  A batch that takes longer than ``timeout_s``
    is cut off; nothing is lost, as the next start runs it again."""
    batch = lambda: (query.lastProgress or {}).get("batchId")
    before, until = batch(), time.monotonic() + timeout_s
    while query.isActive and query.status["isTriggerActive"] and batch() == before and time.monotonic() < until:
        time.sleep(0.05)
    query.stop()


def run_until_stopped(queries: Sequence[StreamingQuery], stop: threading.Event, poll_s: float = 0.5) -> None:
    """Return when all queries have ended or, once ``stop`` is set, have been stopped.

    When one fails, the others are stopped too and its error is raised.
    """
    while any(q.isActive for q in queries) and not any(q.exception() for q in queries if not q.isActive):
        if stop.wait(poll_s):
            break
    for query in queries:
        if query.isActive:
            stop_after_batch(query)
    for query in queries:
        if query.exception():
            raise query.exception()


def print_tap(folder: str, count: int, rows: list[Row]) -> None:
    """Show how many records a batch has published, and the first of them."""
    print(f"{folder}: {count} rows", flush=True)
    for row in rows:
        print("  " + ", ".join(f"{name}={_readable(name, value)}" for name, value in row.asDict().items()), flush=True)


def _readable(name: str, value: object) -> object:
    if not isinstance(value, (bytes, bytearray)):
        return value
    return int.from_bytes(value, "big", signed=True) if name == "value" and len(value) == 8 else bytes(value).decode(errors="replace")
