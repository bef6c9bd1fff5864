"""Brute-force, single-process versions of the jobs, written straight from their
definitions with plain Python loops over the parquet tables.  The Spark jobs
are compared with these on small tables."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq

from playmetrics.functions.avro_codec import CUSTOMER, PLAYED, TEXT, AvroDecodeError

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
FIELDS = ["sequence", "customerId", "title", "artist", "album"]


def ms(ts: datetime) -> int:
    return (ts - EPOCH) // timedelta(milliseconds=1)


def ts_of(m: int) -> datetime:
    return EPOCH + timedelta(milliseconds=m)


def rows(d: str, table: str) -> list[dict]:
    return pq.read_table(f"{d}/{table}.parquet").to_pylist()


# ------------------------------------------------------------------ decoding


def parse_json_play(value: bytes | None) -> dict:
    out = dict.fromkeys(FIELDS)
    if value is None:
        return out
    try:
        obj = json.loads(value.decode("utf-8"))
    except (UnicodeDecodeError, ValueError):
        return out
    if not isinstance(obj, dict):
        return out
    seq = obj.get("sequence")
    if isinstance(seq, int) and not isinstance(seq, bool) and -(2**31) <= seq < 2**31:
        out["sequence"] = seq
    for f in FIELDS[1:]:
        v = obj.get(f)
        if isinstance(v, str):
            out[f] = v
    return out


def json_plays(d: str) -> list[dict]:
    out = []
    for r in rows(d, "play_json_messages"):
        p = parse_json_play(r["value"])
        p.update(ts=r["timestamp"], partition=r["partition"], offset=r["offset"], record=0)
        out.append(p)
    return out


def avro_records(d: str, table: str, codec, names: list[str]) -> list[dict]:
    out = []
    for r in rows(d, table):
        if r["value"] is None:
            continue
        try:
            recs = codec.decode(r["value"])
        except AvroDecodeError:
            continue
        for i, rec in enumerate(recs):
            row = dict(zip(names, rec))
            row.update(ts=r["timestamp"], partition=r["partition"], offset=r["offset"], record=i, topic=r["topic"])
            out.append(row)
    return out


def avro_plays(d: str) -> list[dict]:
    return avro_records(d, "play_avro_messages", PLAYED, FIELDS)


def avro_changes(d: str) -> list[dict]:
    return avro_records(d, "customer_avro_messages", CUSTOMER, ["name", "id", "country"])


def avro_texts(d: str) -> list[dict]:
    return avro_records(d, "token_messages", TEXT, ["elem"])


def snapshot(d: str) -> list[dict]:
    return rows(d, "customer_snapshot")


def customer_number(s: str | None, signed: bool = True) -> int | None:
    if s is None:
        return None
    t = s.strip(" ")
    pat = r"[+-]?[0-9]+" if signed else r"[0-9]+"
    if not re.fullmatch(pat, t):
        return None
    n = int(t)
    return n if -(2**63) <= n < 2**63 else None


# ------------------------------------------------------------------- queries


def country_counts_snapshot(d: str) -> Counter:
    by_id = defaultdict(list)
    for s in snapshot(d):
        by_id[s["id"]].append(s)
    out = Counter()
    for p in json_plays(d):
        matches = by_id.get(customer_number(p["customerId"]), [])
        if not matches:
            out["unknown"] += 1
        for m in matches:
            out[m["country"] if m["country"] is not None else "unknown"] += 1
    return out


def snapshot_pairs(d: str) -> list[tuple[dict, dict | None]]:
    by_id = defaultdict(list)
    for s in snapshot(d):
        by_id[s["id"]].append(s)
    out = []
    for p in json_plays(d):
        matches = by_id.get(customer_number(p["customerId"]), [])
        if not matches:
            out.append((p, None))
        for m in matches:
            out.append((p, m))
    return out


def temporal(plays: list[dict], changes: list[dict]) -> list[tuple[dict, dict | None]]:
    by_id = defaultdict(list)
    for c in changes:
        by_id[c["id"]].append(c)
    out = []
    for p in plays:
        best = None
        for c in by_id.get(p["customerId"], []) if p["customerId"] is not None else []:
            if c["ts"] <= p["ts"]:
                k = (c["ts"], c["partition"], c["offset"], c["record"])
                if best is None or k > best[0]:
                    best = (k, c)
        out.append((p, best[1] if best else None))
    return out


def stream_times(plays: list[dict]) -> list[datetime]:
    """Greatest ts among plays of the same (topic, partition) at or before each play's offset."""
    per = defaultdict(list)
    for i, p in enumerate(plays):
        per[(p.get("topic"), p["partition"])].append(i)
    out = [None] * len(plays)
    for idx in per.values():
        idx.sort(key=lambda i: plays[i]["offset"])
        by_off = defaultdict(list)
        for i in idx:
            by_off[plays[i]["offset"]].append(i)
        cur = None
        for off in sorted(by_off):
            for i in by_off[off]:
                cur = plays[i]["ts"] if cur is None or plays[i]["ts"] > cur else cur
            for i in by_off[off]:
                out[i] = cur
    return out


def accepted_plays(d: str, size: int = 60_000, grace: int = 86_340_000):
    plays = avro_plays(d)
    T = stream_times(plays)
    acc, late = [], []
    for p, t in zip(plays, T):
        w = ms(p["ts"]) - ms(p["ts"]) % size
        (acc if w + size > ms(t) - grace else late).append((p, w, t))
    return acc, late


def prior_max(msgs: list[dict]) -> list[datetime | None]:
    """Greatest timestamp at a smaller offset of the same topic partition."""
    per = defaultdict(list)
    for i, m in enumerate(msgs):
        per[(m["topic"], m["partition"])].append(i)
    out = [None] * len(msgs)
    for idx in per.values():
        by_off = defaultdict(list)
        for i in idx:
            by_off[msgs[i]["offset"]].append(i)
        cur = None
        for off in sorted(by_off):
            for i in by_off[off]:
                out[i] = cur
            for i in by_off[off]:
                t = msgs[i]["timestamp"]
                cur = t if cur is None or t > cur else cur
    return out


def retries(msgs: list[dict]) -> list[tuple]:
    index = {(m["topic"], m["partition"], m["offset"]): m for m in msgs}
    out = []
    for m in msgs:
        prev = index.get((m["topic"], m["partition"], m["offset"] - 1))
        if prev and (prev["key"], prev["value"], prev["timestamp"]) == (m["key"], m["value"], m["timestamp"]):
            start = m["offset"] - 1
            while True:
                q = index.get((m["topic"], m["partition"], start - 1))
                cur = index[(m["topic"], m["partition"], start)]
                if q and (q["key"], q["value"], q["timestamp"]) == (cur["key"], cur["value"], cur["timestamp"]):
                    start -= 1
                else:
                    break
            out.append((m["topic"], m["partition"], m["offset"], start))
    return out


def latest_changes(changes: list[dict], key) -> dict:
    best = {}
    for c in changes:
        k = key(c)
        if k is None:
            continue
        o = (c["ts"], c["partition"], c["offset"], c["record"])
        if k not in best or o > best[k][0]:
            best[k] = (o, c)
    return {k: v[1] for k, v in best.items()}


def read_count(topic: str, value: bytes | None) -> int | None:
    if value is None:
        return None
    if topic in ("counts.by-window", "counts.by-country"):
        return int.from_bytes(value, "big", signed=True) if len(value) == 8 else None
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return None
    if not re.fullmatch(r"[0-9]+", text):
        return None
    n = int(text)
    return n if n < 2**63 else None
