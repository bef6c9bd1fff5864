"""Running title counts that move to another number of state partitions."""

from __future__ import annotations

from collections import Counter

import pytest

from playmetrics.sinks import folders
from playmetrics.streaming import jobs, totals
from tests import brute as B


def halves(d: str) -> list[tuple]:
    last: dict = {}
    for r in B.rows(d, "play_avro_messages"):
        at = r["topic"], r["partition"]
        last[at] = max(last.get(at, 0), r["offset"])
    plays = [p for p in B.avro_plays(d) if p["title"] is not None]
    early = Counter(p["title"] for p in plays if 2 * p["offset"] <= last[p["topic"], p["partition"]])
    return sorted((t, early[t], n) for t, n in Counter(p["title"] for p in plays).items())


def state_partitions(spark, checkpoint: str) -> int:
    return len([n for n in folders.names(spark, f"{checkpoint}/state/0") if n.isdigit()])


@pytest.mark.parametrize("before, after", [(4, 8), (3, 2)])
def test_counts_go_on_with_another_number_of_partitions(spark, tables, tmp_path, before, after):
    configured = spark.conf.get(totals.PARTITIONS)
    found = totals.title_totals_resized(spark, tables, before, after, work=str(tmp_path))
    assert sorted(map(tuple, found.collect())) == halves(tables)
    assert [state_partitions(spark, f"{tmp_path}/checkpoints/{n}") for n in ("first", "second")] == [before, after]
    assert spark.conf.get(totals.PARTITIONS) == configured


def test_a_failed_run_continues(spark, tables, tmp_path, monkeypatch):
    """The second query fails once after it has counted its batch but not published it."""
    write = jobs.FolderSink.__call__

    def fail(self, batch, batch_id):
        if any(path.endswith("/second") for path in self.outputs):
            batch.count()
            raise OSError("made-up failure of the storage")
        write(self, batch, batch_id)

    monkeypatch.setattr(jobs.FolderSink, "__call__", fail)
    with pytest.raises(Exception, match="made-up failure"):
        totals.title_totals_resized(spark, tables, work=str(tmp_path)).collect()
    monkeypatch.setattr(jobs.FolderSink, "__call__", write)
    for _ in range(2):  # and a finished one adds nothing
        found = totals.title_totals_resized(spark, tables, work=str(tmp_path))
        assert sorted(map(tuple, found.collect())) == halves(tables)
