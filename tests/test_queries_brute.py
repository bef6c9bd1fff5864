"""Each job against its brute-force definition, on sf0.01 and on the odd tables
(nulls, repeated rows, repeated keys)."""

from __future__ import annotations

import json
import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmetrics.functions.avro_codec import CUSTOMER, PLAYED
from playmetrics.plans import approx, count_topics, countries, customers, history, ingest, listening, publish, songs, tokens, windows
from playmetrics.schemas import ENVELOPE
from playmetrics.sinks.tables import read_current
from tests import brute as B


def norm(v):
    if isinstance(v, datetime):
        return B.ms(v)
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def collect(df) -> Counter:
    cols = [
        F.unix_millis(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return Counter(tuple(norm(v) for v in r) for r in df.select(*cols).collect())


def expect(rows) -> Counter:
    return Counter(tuple(norm(v) for v in r) for r in rows)


def check(df, rows):
    got, want = collect(df), expect(rows)
    assert got == want, (sorted((got - want).items(), key=str)[:5], sorted((want - got).items(), key=str)[:5])


# ----------------------------------------------------------------- ingest


def test_json_play_ingest(spark, tables):
    want = [(p["sequence"], p["customerId"], p["title"], p["artist"], p["album"], p["ts"], p["partition"], p["offset"])
            for p in B.json_plays(tables)]
    check(ingest.json_play_ingest(spark, tables), want)


def test_avro_play_ingest(spark, tables):
    want = [(p["partition"], p["offset"], p["record"], *[p[f] for f in B.FIELDS], p["ts"]) for p in B.avro_plays(tables)]
    check(ingest.avro_play_ingest(spark, tables), want)


def test_avro_customer_ingest(spark, tables):
    want = [(c["partition"], c["offset"], c["record"], c["name"], c["id"], c["country"], c["ts"]) for c in B.avro_changes(tables)]
    check(ingest.avro_customer_ingest(spark, tables), want)


def test_avro_token_ingest(spark, tables):
    want = [(t["partition"], t["offset"], t["record"], t["elem"], t["ts"]) for t in B.avro_texts(tables)]
    check(ingest.avro_token_ingest(spark, tables), want)


def test_topic_scan_from_offsets(spark, tables):
    msgs = B.rows(tables, "play_json_messages")
    cols = ["key", "value", "topic", "partition", "offset", "timestamp"]
    check(ingest.topic_scan_from_offsets(spark, tables), [tuple(m[c] for c in cols) for m in msgs])
    starts = {0: 5, 1: "latest"}
    want = [tuple(m[c] for c in cols) for m in msgs
            if (m["partition"] == 0 and m["offset"] >= 5) or m["partition"] not in (0, 1)]
    check(ingest.topic_scan_from_offsets(spark, tables, starts), want)


# -------------------------------------------------------------- snapshot rule


def test_country_counts_snapshot(spark, tables):
    check(countries.country_counts_snapshot(spark, tables), B.country_counts_snapshot(tables).items())


def test_country_title_counts_snapshot(spark, tables):
    c = Counter()
    for p, m in B.snapshot_pairs(tables):
        country = m["country"] if m and m["country"] is not None else "unknown"
        c[(country, p["title"] if p["title"] is not None else "unknown")] += 1
    check(countries.country_title_counts_snapshot(spark, tables), [(*k, v) for k, v in c.items()])


def test_top_titles_per_country(spark, tables):
    c = Counter()
    for p, m in B.snapshot_pairs(tables):
        country = m["country"] if m and m["country"] is not None else "unknown"
        c[(country, p["title"] if p["title"] is not None else "unknown")] += 1
    per = defaultdict(list)
    for (country, title), n in c.items():
        per[country].append((title, n))
    want = []
    for country, items in per.items():
        for title, n in items:
            rank = 1 + sum(1 for _, m in items if m > n)
            if rank <= 10:
                want.append((country, title, n, rank))
    check(countries.top_titles_per_country(spark, tables), want)


def test_daily_country_counts(spark, tables):
    c = Counter()
    for p, m in B.snapshot_pairs(tables):
        country = m["country"] if m and m["country"] is not None else "unknown"
        c[(p["ts"].date(), country)] += 1
    check(countries.daily_country_counts(spark, tables), [(*k, v) for k, v in c.items()])


def test_unmatched_customer_ids(spark, tables):
    c = Counter(p["customerId"] for p, m in B.snapshot_pairs(tables) if m is None)
    check(countries.unmatched_customer_ids(spark, tables), c.items())


def test_enrich_static(spark, tables):
    def u(v):
        return "unknown" if v is None else v

    want = []
    for p, m in B.snapshot_pairs(tables):
        want.append((p["partition"], p["offset"], p["sequence"], u(p["customerId"]), u(p["title"]), u(p["artist"]),
                     u(p["album"]), p["ts"], m["id"] if m else None, u(m["country"] if m else None), u(m["name"] if m else None)))
    check(countries.enrich_static_plays(spark, tables), want)


# --------------------------------------------------------- change-stream rule


def temporal_rows(tables):
    return B.temporal(B.avro_plays(tables), B.avro_changes(tables))


def test_enrich_temporal_left(spark, tables):
    want = [(p["partition"], p["offset"], p["record"], c["id"] if c else p["customerId"], c["country"] if c else "unknown",
             p["title"], p["artist"], c["name"] if c else "unknown") for p, c in temporal_rows(tables)]
    check(countries.enrich_temporal_left(spark, tables), want)


def test_enrich_temporal_inner(spark, tables):
    want = [(p["partition"], p["offset"], p["record"], c["id"], c["country"], p["title"], p["artist"], c["name"])
            for p, c in temporal_rows(tables) if c]
    check(countries.enrich_temporal_inner(spark, tables), want)


def test_enrich_temporal_small_buckets(spark, tables):
    """The result does not depend on the bucket size of the as-of join."""
    a = collect(countries.enrich_temporal_left(spark, tables, slice_ms=3 * 3_600_000))
    b = collect(countries.enrich_temporal_left(spark, tables, slice_ms=30 * 86_400_000))
    assert a == b


def test_country_counts_latest_and_known(spark, tables):
    rows = temporal_rows(tables)
    left = Counter(c["country"] if c else "unknown" for p, c in rows)
    inner = Counter(c["country"] for p, c in rows if c)
    check(countries.country_counts_latest_customer(spark, tables), left.items())
    check(countries.country_counts_known_customers(spark, tables), inner.items())


def test_country_title_counts_latest_customer(spark, tables):
    c = Counter((c["country"] if c else "unknown", p["title"]) for p, c in temporal_rows(tables))
    check(countries.country_title_counts_latest_customer(spark, tables), [(*k, v) for k, v in c.items()])


def test_title_window_counts_by_country(spark, tables):
    c = Counter()
    for p, ch in temporal_rows(tables):
        w = B.ms(p["ts"]) - B.ms(p["ts"]) % 3_600_000
        c[(ch["country"] if ch else "unknown", p["title"], w, w + 3_600_000)] += 1
    check(countries.title_window_counts_by_country(spark, tables), [(*k, v) for k, v in c.items()])


def test_country_counts_changelog(spark, tables):
    rows = sorted(temporal_rows(tables), key=lambda pc: (pc[0]["ts"], pc[0]["partition"], pc[0]["offset"], pc[0]["record"]))
    seen = Counter()
    want = []
    for p, c in rows:
        country = c["country"] if c else "unknown"
        seen[country] += 1
        want.append((p["partition"], p["offset"], p["record"], country, seen[country]))
    check(countries.country_counts_changelog(spark, tables), want)


def test_country_counts_reconcile(spark, tables):
    static = B.country_counts_snapshot(tables)
    temporal = Counter(c["country"] if c else "unknown" for p, c in B.temporal(B.json_plays(tables), B.avro_changes(tables)))
    want = [(k, static.get(k, 0), temporal.get(k, 0), static.get(k, 0) - temporal.get(k, 0)) for k in set(static) | set(temporal)]
    check(countries.country_counts_reconcile(spark, tables), want)


# ---------------------------------------------------------------- customers


def test_latest_customer(spark, tables):
    latest = B.latest_changes(B.avro_changes(tables), lambda c: c["id"])
    check(customers.latest_customer(spark, tables), [(k, c["name"], c["country"], c["ts"]) for k, c in latest.items()])
    per = Counter(c["country"] for c in latest.values())
    check(customers.customers_per_country(spark, tables), per.items())


def test_snapshot_from_updates_and_merge(spark, tables):
    latest = B.latest_changes(B.avro_changes(tables), lambda c: B.customer_number(c["id"], signed=False))
    check(customers.snapshot_from_updates(spark, tables), [(k, c["country"], c["name"]) for k, c in latest.items()])
    snap = B.snapshot(tables)
    kept = {(s["id"], s["country"], s["name"]) for s in snap if s["id"] not in latest}
    check(customers.customer_snapshot_merge(spark, tables), [*kept, *[(k, c["country"], c["name"]) for k, c in latest.items()]])
    drift = {(s["id"], s["country"], latest[s["id"]]["country"], latest[s["id"]]["ts"]) for s in snap
             if s["id"] in latest and s["country"] != latest[s["id"]]["country"]}
    check(customers.snapshot_drift(spark, tables), drift)


def test_snapshot_scan_and_duplicates(spark, tables):
    snap = B.snapshot(tables)
    check(customers.customer_snapshot_scan(spark, tables), [(s["id"], s["country"], s["name"]) for s in snap])
    per = defaultdict(list)
    for s in snap:
        per[s["id"]].append((s["country"], s["name"]))
    want = [(i, len(v), len(set(v))) for i, v in per.items() if len(v) > 1]
    check(customers.snapshot_duplicate_ids(spark, tables), want)


def test_customer_country_history(spark, tables):
    per = defaultdict(list)
    for c in B.avro_changes(tables):
        per[c["id"]].append(c)
    want = []
    for i, cs in per.items():
        cs.sort(key=lambda c: (c["ts"], c["partition"], c["offset"], c["record"]))
        stretches = []
        for c in cs:
            if stretches and stretches[-1][0] == c["country"]:
                stretches[-1][2] += 1
            else:
                stretches.append([c["country"], c["ts"], 1])
        for j, (country, start, n) in enumerate(stretches):
            nxt = stretches[j + 1][1] if j + 1 < len(stretches) else None
            want.append((i, country, start, nxt, n))
    check(customers.customer_country_history(spark, tables), want)


# ------------------------------------------------------------------ windows


def test_title_window_counts(spark, tables):
    acc, late = B.accepted_plays(tables)
    c = Counter((p["title"], w) for p, w, t in acc)
    want = [(title, w, w + 60_000, f"{title}#{w}_{w + 60_000}", n) for (title, w), n in c.items()]
    check(windows.title_window_counts(spark, tables), want)
    want_late = [(p["partition"], p["offset"], p["record"], p["title"], p["ts"], w, t, B.ms(t) - B.ms(p["ts"])) for p, w, t in late]
    check(windows.late_plays(spark, tables), want_late)


def test_title_window_changelog(spark, tables):
    acc, _ = B.accepted_plays(tables)
    acc.sort(key=lambda x: (x[0]["ts"], x[0]["partition"], x[0]["offset"], x[0]["record"]))
    seen = Counter()
    want = []
    for p, w, _t in acc:
        seen[(p["title"], w)] += 1
        want.append((p["partition"], p["offset"], p["record"], f"{p['title']}#{w}_{w + 60_000}", seen[(p["title"], w)]))
    check(windows.title_window_changelog(spark, tables), want)


def test_title_window_counts_all_and_artist(spark, tables):
    plays = B.avro_plays(tables)
    c = Counter((p["title"], B.ms(p["ts"]) - B.ms(p["ts"]) % 60_000) for p in plays)
    check(windows.title_window_counts_all(spark, tables),
          [(t, w, w + 60_000, f"{t}#{w}_{w + 60_000}", n) for (t, w), n in c.items()])
    a = Counter((p["artist"], B.ms(p["ts"]) - B.ms(p["ts"]) % 60_000) for p in plays)
    check(windows.artist_window_counts(spark, tables), [(t, w, w + 60_000, n) for (t, w), n in a.items()])


def test_title_window_counts_no_retries(spark, tables):
    msgs = B.rows(tables, "play_avro_messages")
    retried = {(t, p, o) for t, p, o, _ in B.retries(msgs)}
    c = Counter()
    for m in msgs:
        if (m["topic"], m["partition"], m["offset"]) in retried or m["value"] is None:
            continue
        try:
            recs = PLAYED.decode(m["value"])
        except Exception:
            continue
        for r in recs:
            w = B.ms(m["timestamp"]) - B.ms(m["timestamp"]) % 60_000
            c[(r[2], w)] += 1
    check(windows.title_window_counts_no_retries(spark, tables), [(t, w, w + 60_000, n) for (t, w), n in c.items()])


def test_title_minute_counts_closed(spark, tables):
    plays = B.json_plays(tables)
    wm = max(B.ms(p["ts"]) for p in plays) - 60_000
    c = Counter((p["title"], B.ms(p["ts"]) - B.ms(p["ts"]) % 60_000) for p in plays)
    want = [(t, w, w + 60_000, n) for (t, w), n in c.items() if w + 60_000 <= wm]
    check(windows.title_minute_counts_closed(spark, tables), want)
    check(publish.count_publish_text(spark, tables),
          [(None if t is None else t.encode("utf-8"), str(n)) for t, w, e, n in want])


def test_top_titles_per_window(spark, tables):
    c = Counter((B.ms(p["ts"]) - B.ms(p["ts"]) % 3_600_000, p["title"]) for p in B.json_plays(tables) if p["title"] is not None)
    per = defaultdict(list)
    for (w, t), n in c.items():
        per[w].append((t, n))
    want = []
    for w, items in per.items():
        for t, n in items:
            rank = 1 + sum(1 for _, m in items if m > n)
            if rank <= 10:
                want.append((w, t, n, rank))
    check(windows.top_titles_per_window(spark, tables), want)


# ------------------------------------------------------------------- tokens


def test_token_counts_and_changelog(spark, tables):
    texts = B.avro_texts(tables)
    c = Counter(tok for t in texts for tok in t["elem"])
    check(tokens.token_counts(spark, tables), c.items())
    check(publish.count_publish_binary(spark, tables), [(k.encode("utf-8"), n.to_bytes(8, "big", signed=True)) for k, n in c.items()])
    occ = sorted(((t["ts"], t["partition"], t["offset"], t["record"], i, tok) for t in texts for i, tok in enumerate(t["elem"])))
    seen = Counter()
    want = []
    for ts, part, off, rec, i, tok in occ:
        seen[tok] += 1
        want.append((part, off, i, tok, seen[tok]))
    check(tokens.token_counts_changelog(spark, tables), want)


# --------------------------------------------------------------- count topics


def test_count_topics(spark, tables):
    msgs = B.rows(tables, "count_messages")

    def key(m):
        return None if m["key"] is None else m["key"].decode("utf-8", "replace")

    check(count_topics.count_topic_readback(spark, tables),
          [(m["topic"], key(m), B.read_count(m["topic"], m["value"]), m["offset"], m["partition"]) for m in msgs])
    best = {}
    for m in msgs:
        if m["key"] is None:
            continue
        k, o = (m["topic"], key(m)), (m["timestamp"], m["partition"], m["offset"])
        if k not in best or o > best[k][0]:
            best[k] = (o, m)
    check(count_topics.latest_count_per_key(spark, tables),
          [(*k, B.read_count(m["topic"], m["value"]), m["timestamp"]) for k, (o, m) in best.items() if m["value"] is not None])
    import re

    want = []
    for m in msgs:
        if m["topic"] != "counts.by-window":
            continue
        k = key(m)
        hit = re.fullmatch(r"(.*)#([0-9]+)_([0-9]+)", k, re.S) if k is not None else None
        title, s, e = (hit.group(1), int(hit.group(2)), int(hit.group(3))) if hit else (None, None, None)
        want.append((m["partition"], m["offset"], title, s, e, B.read_count(m["topic"], m["value"])))
    check(count_topics.window_key_parse(spark, tables), want)


# --------------------------------------------------------------- operations


def envelopes(tables, names):
    return [m for n in names for m in B.rows(tables, n)]


# ------------------------------------------------------------------ publish


def test_publish_round_trips(spark, tables):
    plays = B.json_plays(tables)
    got = publish.json_play_publish(spark, tables).collect()
    assert len(got) == len(plays)
    by_id = {(p["partition"], p["offset"]): p for p in plays}
    for r in got:
        obj = json.loads(r["value"])
        assert list(obj) == B.FIELDS and r["key"] is None
        p = by_id[(r["partition"], r["offset"])]
        assert all(obj[f] == p[f] for f in B.FIELDS)
    avro = {(p["partition"], p["offset"], p["record"]): p for p in B.avro_plays(tables)}
    out = publish.avro_play_publish(spark, tables).collect()
    assert len(out) == len(avro)
    for r in out:
        (rec,) = PLAYED.decode(bytes(r["value"]))
        p = avro[(r["partition"], r["offset"], r["record"])]
        assert rec == tuple(p[f] for f in B.FIELDS) and r["timestamp"] is not None
    bridged = publish.avro_to_json_plays(spark, tables).collect()
    assert len(bridged) == len(avro)
    for r in bridged:
        obj = json.loads(r["value"])
        p = avro[(r["partition"], r["offset"], r["record"])]
        assert list(obj) == B.FIELDS and all(obj[f] == p[f] for f in B.FIELDS)
    changes = {(c["partition"], c["offset"], c["record"]): c for c in B.avro_changes(tables)}
    out = publish.avro_customer_publish(spark, tables).collect()
    assert len(out) == len(changes)
    for r in out:
        (rec,) = CUSTOMER.decode(bytes(r["value"]))
        c = changes[(r["partition"], r["offset"], r["record"])]
        assert rec == (c["name"], c["id"], c["country"])


# ------------------------------------------------------------------- sketches


def test_approx_distinct_listeners(spark, tables):
    true = defaultdict(set)
    for p in B.avro_plays(tables):
        true[p["title"]]
        if p["customerId"]:
            true[p["title"]].add(p["customerId"])
    got = {r["title"]: r["listeners_est"] for r in approx.approx_distinct_listeners_per_title(spark, tables).collect()}
    assert set(got) == set(true)
    close = 0
    for t, s in true.items():
        n = len(s)
        if n <= 100:
            assert got[t] == n
        close += abs(got[t] - n) <= 0.05 * n
    assert close >= 0.95 * len(true)


def test_approx_title_counts_per_window(spark, tables):
    c = Counter((p["title"], B.ms(p["ts"]) - B.ms(p["ts"]) % 3_600_000) for p in B.avro_plays(tables))
    n_w = Counter(w for (_t, w), n in c.items() for _ in range(n))
    est = approx.approx_title_counts_per_window(spark, tables)
    got = {(r[0], r[1]): r[2] for r in est.select("title", F.unix_millis("window_start"), "plays_est").collect()}
    assert set(got) == set(c)
    over = sum(1 for k, n in c.items() if got[k] > n + 0.001 * n_w[k[1]])
    assert all(got[k] >= n for k, n in c.items())
    assert over <= max(1, math.ceil(0.01 * len(c)))


def test_approx_top_titles(spark, tables):
    c = Counter(p["title"] for p in B.json_plays(tables) if p["title"] is not None)
    n = sum(c.values())
    got = {r["title"]: r["plays_est"] for r in approx.approx_top_titles(spark, tables).collect()}
    for t, v in c.items():
        if v >= 0.01 * n:
            assert t in got
        if v < 0.009 * n:
            assert t not in got
    for t, est in got.items():
        assert c[t] - 0.001 * n <= est <= c[t]


def test_heavy_hitters_small_summary(spark):
    """With a tiny summary per task the bounds still hold on a skewed column."""
    from playmetrics.operators.sketches import heavy_hitters

    data = [("hot",)] * 500 + [("warm",)] * 120 + [(f"k{i}",) for i in range(380)]
    df = spark.createDataFrame(data, "title string").repartition(4)
    got = {r["title"]: r["estimate"] for r in heavy_hitters(df, "title", 0.1, 0.05).collect()}
    assert "hot" in got and "warm" in got and 500 - 50 <= got["hot"] <= 500
    assert all(not k.startswith("k") for k in got)


def test_enrichment_match_rates(spark, tables):
    snap_ids = {s["id"] for s in B.snapshot(tables)}
    c = Counter()
    for p in B.json_plays(tables):
        day = p["ts"].date()
        c[(day, "snapshot", "plays")] += 1
        c[(day, "snapshot", "matched")] += B.customer_number(p["customerId"]) in snap_ids
    for p, ch in temporal_rows(tables):
        day = p["ts"].date()
        c[(day, "change_stream", "plays")] += 1
        c[(day, "change_stream", "matched")] += ch is not None
    keys = {(d, r) for d, r, _ in c}
    want = [(d, r, c[(d, r, "plays")], c[(d, r, "matched")], c[(d, r, "plays")] - c[(d, r, "matched")]) for d, r in keys]
    check(countries.enrichment_match_rates(spark, tables), want)


def test_late_play_share_per_hour(spark, tables):
    acc, late = B.accepted_plays(tables)
    c = Counter()
    for p, w, t in acc:
        c[(B.ms(p["ts"]) - B.ms(p["ts"]) % 3_600_000, "plays")] += 1
    for p, w, t in late:
        h = B.ms(p["ts"]) - B.ms(p["ts"]) % 3_600_000
        c[(h, "plays")] += 1
        c[(h, "late")] += 1
    hours = {h for h, _ in c}
    want = [(h, c[(h, "plays")], c[(h, "late")], c[(h, "late")] / c[(h, "plays")]) for h in hours]
    check(windows.late_play_share_per_hour(spark, tables), want)


# -------------------------------------------------------------- listeners


def test_listening_sessions(spark, tables):
    times = defaultdict(list)
    for p in B.json_plays(tables):
        if p["customerId"] is not None:
            times[p["customerId"]].append(B.ms(p["ts"]))
    want = []
    for customer, found in times.items():
        found.sort()
        opens = [0, *[i for i in range(1, len(found)) if found[i] - found[i - 1] > 1_800_000], len(found)]
        want += [(customer, B.ts_of(found[a]), B.ts_of(found[b - 1]), b - a) for a, b in zip(opens, opens[1:])]
    check(listening.listening_sessions(spark, tables).select("customerId", "session_start", "session_end", "plays"), want)


def trending(plays: list[tuple[date, str | None]], k: int = 10) -> list[tuple]:
    counts = Counter((d, t) for d, t in plays if t is not None)
    first, out = min((d for d, _ in counts), default=None), []
    growth = {(d, t): n - counts[d - timedelta(days=1), t] for (d, t), n in list(counts.items()) if d != first}
    for (d, t), g in growth.items():
        rank = 1 + sum(other > g for (day, _), other in growth.items() if day == d)
        if g > 0 and rank <= k:
            out.append((d, t, counts[d, t], counts[d, t] - g, g, rank))
    return out


def test_trending_titles(spark, tables):
    check(listening.trending_titles(spark, tables), trending([(p["ts"].date(), p["title"]) for p in B.json_plays(tables)]))


def test_trending_titles_start_on_the_first_day_with_a_title(spark, tmp_path):
    days = [(1, b"oops"), (2, b'{"title":"a"}'), (3, b'{"title":"a"}'), (3, b'{"title":"a"}'), (3, b'{"title":"b"}')]
    rows = [(None, v, "plays.json", 0, i, datetime(2025, 3, d, 12)) for i, (d, v) in enumerate(days)]
    spark.createDataFrame(rows, ENVELOPE).write.parquet(f"{tmp_path}/play_json_messages.parquet")
    found = listening.trending_titles(spark, str(tmp_path)).collect()
    assert sorted((r["day"].day, r["title"], r["growth"]) for r in found) == [(3, "a", 1), (3, "b", 1)]


def test_listener_retention(spark, tables):
    days = defaultdict(set)
    for p in B.json_plays(tables):
        if p["customerId"] is not None:
            days[p["customerId"]].add(p["ts"].date())
    size = Counter(min(found) for found in days.values())
    groups = Counter((min(found), (d - min(found)).days) for found in days.values() for d in found)
    check(listening.listener_retention(spark, tables), [(first, after, n, n / size[first]) for (first, after), n in groups.items()])


def catalog(plays: list[dict]) -> list[tuple]:
    found = defaultdict(list)
    for p in plays:
        if p["title"] is not None:
            found[songs.likeness(p["title"]), songs.likeness(p["artist"])].append(p)

    def usual(group, field):
        counts = Counter(p[field] for p in group if p[field] is not None)
        return min(counts, key=lambda text: (-counts[text], text), default=None)

    return [(*[usual(g, f) for f in ("title", "artist", "album")], len({(p["title"], p["artist"]) for p in g}), len(g)) for g in found.values()]


def test_song_catalog(spark, tables):
    check(songs.song_catalog(spark, tables), catalog(B.json_plays(tables)))


def test_alike_spellings_are_one_song(spark, tmp_path):
    """Spellings made up for the test."""
    plays = [("Stra\u00dfe", "X", "b"), ("STRASSE", "x ", "a"), ("\u2003strasse\u0085", " X", None), ("Stra\u00dfe", None, None),
             ("Caf\u00e9  Noir", "Y", None), ("CAFE\u0301\tNOIR", "Y", None), ("Cafe Noir", "Y", None), ("", None, "c"), (" ", None, "c"), ("I", "", None), ("\u0131", "", None)]
    rows = [(None, json.dumps(dict(zip(("title", "artist", "album"), p))).encode(), "plays.json", 0, i, datetime(2025, 3, 1)) for i, p in enumerate(plays)]
    spark.createDataFrame(rows, ENVELOPE).write.parquet(f"{tmp_path}/play_json_messages.parquet")
    want = [("STRASSE", " X", "a", 3, 3), ("Stra\u00dfe", None, None, 1, 1), ("CAFE\u0301\tNOIR", "Y", None, 2, 2), ("Cafe Noir", "Y", None, 1, 1),
            ("", None, "c", 2, 2), ("I", "", None, 1, 1), ("\u0131", "", None, 1, 1)]
    check(songs.song_catalog(spark, str(tmp_path)), want)
    assert [songs.write_song_catalog(spark, str(tmp_path), f"{tmp_path}/songs") for _ in range(2)] == [1, 2]
    check(read_current(spark, f"{tmp_path}/songs"), want)


def test_country_counts_snapshot_json(spark, tables):
    known = defaultdict(list)
    for r in B.rows(tables, "customer_snapshot_lines"):
        try:
            c = json.loads(r["line"] or "")
        except ValueError:
            continue
        if isinstance(c, dict) and type(c.get("id")) is int:
            known[c["id"]].append(c.get("country") if isinstance(c.get("country"), str) else "unknown")
    want = Counter()
    for p in B.json_plays(tables):
        text = (p["customerId"] or "").strip(" ")
        want.update(known.get(int(text) if re.fullmatch("[+-]?[0-9]+", text) else None) or ["unknown"])
    check(countries.country_counts_snapshot_json(spark, tables), want.items())


# ------------------------------------------------------------ play history


def corrections(d: str) -> list[tuple]:
    first = {}
    for c in sorted(B.avro_changes(d), key=lambda c: (c["ts"], c["partition"], c["offset"], c["record"])):
        first.setdefault(c["id"], c)
    plays = [(p, first[p["customerId"]]) for p in B.avro_plays(d) if p["customerId"] in first]
    return [(p["partition"], p["offset"], p["record"], p["customerId"], p["title"], p["artist"], c["country"], c["name"], c["ts"])
            for p, c in plays if c["ts"] > p["ts"]]


def test_unknown_play_corrections(spark, tables):
    want = corrections(tables)
    assert want
    check(countries.unknown_play_corrections(spark, tables), want)


def test_country_counts_corrected(spark, tables):
    want = Counter(c["country"] if c else "unknown" for _, c in B.temporal(B.avro_plays(tables), B.avro_changes(tables)))
    for row in corrections(tables):
        want[row[6]] += 1
        want["unknown"] -= 1
    check(countries.country_counts_corrected(spark, tables), (+want).items())


def test_title_window_counts_stream(spark, tables):
    plays = B.avro_plays(tables)
    triggers, want, watermark = defaultdict(list), Counter(), -math.inf
    for p, time in zip(plays, B.stream_times(plays)):
        triggers[time.date()].append(p)
    for day in sorted(triggers):
        for p in triggers[day]:
            start = B.ms(p["ts"]) // 60_000 * 60_000
            want[p["title"], start] += start + 60_000 > watermark
        watermark = max(watermark, *(B.ms(p["ts"]) - 86_340_000 for p in triggers[day]))
    check(windows.title_window_counts_stream(spark, tables),
          [(t, B.ts_of(w), B.ts_of(w + 60_000), f"{t}#{w}_{w + 60_000}", n) for (t, w), n in (+want).items()])


def test_play_history(spark, tables):
    sent = {}
    for name in ("json", "avro"):
        messages = B.rows(tables, f"play_{name}_messages")
        again = {(r[0], r[1], r[2]) for r in B.retries(messages)}
        sent[name] = {(m["topic"], m["partition"], m["offset"]): m for m in messages} | dict.fromkeys(again)
    plays = [p for p in B.avro_plays(tables) if sent["avro"][p["topic"], p["partition"], p["offset"]]]
    for m in filter(None, sent["json"].values()):
        try:
            is_object = isinstance(json.loads(m["value"] or b""), dict)
        except ValueError:
            continue
        if is_object:
            plays.append(B.parse_json_play(m["value"]) | {k: m[k] for k in ("topic", "partition", "offset")} | {"record": 0, "ts": m["timestamp"]})
    want = [(p["topic"], p["partition"], p["offset"], p["record"], p["ts"], p["ts"].date(), *[p[f] for f in B.FIELDS], c["country"] if c else "unknown")
            for p, c in B.temporal(plays, B.avro_changes(tables))]
    check(history.play_history(spark, tables), want)


def test_history_table_is_the_same_after_a_rerun(spark, tmp_path):
    """Made-up plays on two days; later one more day and a late play of the second."""
    def topics(folder: str, plays: list[tuple[int, int, str]]) -> str:
        play = [(None, PLAYED.encode([(i, "c1", t, "a", "b")]), "plays.avro", 0, i, datetime(2025, 3, d, 12)) for i, d, t in plays]
        change = [(None, CUSTOMER.encode([("Ann", "c1", "Spain")]), "customers.avro", 0, 0, datetime(2025, 3, 2))]
        for name, rows in {"play_avro": play, "customer_avro": change, "play_json": []}.items():
            spark.createDataFrame(rows, ENVELOPE).write.parquet(f"{tmp_path}/{folder}/{name}_messages.parquet")
        return f"{tmp_path}/{folder}"

    first, table = topics("first", [(0, 1, "x"), (1, 2, "y"), (2, 2, "y")]), f"{tmp_path}/history"
    assert history.write_play_history(spark, first, table) == ["2025-03-01", "2025-03-02"]
    once = collect(history.read_history(spark, table))
    assert history.write_play_history(spark, first, table) == []
    assert collect(history.read_history(spark, table)) == once and once.total() == 3
    second = topics("second", [(0, 1, "x"), (1, 2, "y"), (2, 2, "y"), (3, 3, "z"), (4, 2, "late")])
    assert history.write_play_history(spark, second, table) == ["2025-03-02", "2025-03-03"]
    found = history.read_history(spark, table)
    assert found.where("day = '2025-03-02'").count() == 3 and found.count() == 5
    assert {r["country"] for r in found.where("day > '2025-03-01'").collect()} == {"Spain"}
