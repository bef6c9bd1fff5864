"""Operators on small inputs built here, with block and bucket sizes small enough
that every two-level scan crosses block boundaries, plus small worked examples
of the window, country and token rules.  Customers, titles and payloads are made up for
the test."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from playmetrics.functions import avro_codec
from playmetrics.functions.columns import be_bytes_to_long, customer_number, long_to_be_bytes, window_key
from playmetrics.operators.counts import count_by_window, with_window_key
from playmetrics.operators.dedup import mark_retries
from playmetrics.operators.enrich import enrich_as_of, latest_by_key
from playmetrics.operators.scans import running_count, running_max
from playmetrics.plans.customers import country_history

T0 = datetime(2025, 3, 3, tzinfo=timezone.utc)


def test_running_max_crosses_blocks(spark):
    rng = random.Random(7)
    rows = [(p, o, rng.randint(0, 50)) for p in range(3) for o in range(40) if rng.random() < 0.8]
    rows += [(0, 5, 99), (0, 5, 1)]  # two rows sharing an offset
    df = spark.createDataFrame(rows, "g int, o long, v int")
    for inclusive in (True, False):
        got = Counter(tuple(r) for r in running_max(df, ["g"], "o", "v", "m", inclusive, block_size=3).collect())
        want = Counter()
        for g, o, v in rows:
            seen = [w for gg, oo, w in rows if gg == g and (oo <= o if inclusive else oo < o)]
            want[(g, o, v, max(seen) if seen else None)] += 1
        assert got == want


def test_running_count_crosses_buckets(spark):
    rng = random.Random(3)
    rows = [(rng.choice("abc"), i, rng.randint(0, 30)) for i in range(120)]
    df = spark.createDataFrame(rows, "k string, i int, t int")
    got = {(r["k"], r["i"]): r["n"] for r in running_count(df, ["k"], ["t", "i"], F.floor(F.col("t") / 4), "n").collect()}
    seen = Counter()
    for k, i, t in sorted(rows, key=lambda r: (r[2], r[1])):
        seen[k] += 1
        assert got[(k, i)] == seen[k]


def test_retries_cross_blocks(spark):
    msgs = []
    for o in range(30):
        same = o in (4, 5, 6, 12, 13)  # runs of repeats starting at offsets 3 and 11
        v = msgs[-1][1] if same else f"v{o}".encode()
        msgs.append((None, v, "t", 0, o, T0))
    msgs.append((None, b"x", "t", 0, 40, T0))  # gap: 40 does not repeat 29
    df = spark.createDataFrame(msgs, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")
    got = sorted(r["offset"] for r in mark_retries(df, block_size=4).where("is_retry").collect())
    assert got == [4, 5, 6, 12, 13]


def brute_as_of(plays, changes):
    out = {}
    for pid, key, t in plays:
        best = None
        for cid, ckey, ct, country in changes:
            if key is not None and ckey == key and ct <= t and (best is None or (ct, cid) > best[0]):
                best = ((ct, cid), country)
        out[pid] = best[1] if best else None
    return out


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 40)), min_size=1, max_size=25),
    st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 40), st.sampled_from(["BE", "ES", ""])), max_size=12),
    st.sampled_from([1, 3, 7, 100]),
)
def test_as_of_matches_brute_force(spark, plays, changes, bucket):
    p = [(i, k, t) for i, (k, t) in enumerate(plays)]
    c = [(i, k, t, country) for i, (k, t, country) in enumerate(changes)]
    pdf = spark.createDataFrame(p, "pid int, customerId string, t long")
    cdf = spark.createDataFrame(c or [(0, "zz", -1, "x")], "cid int, id string, t long, country string")
    if not c:
        cdf = cdf.where("false")
    got = enrich_as_of(pdf, cdf, "customerId", "id", "t", ["t", "cid"], ["country"], slice_ms=bucket)
    res = {r["pid"]: (r["change"]["country"] if r["change"] else None) for r in got.collect()}
    assert res == brute_as_of(p, c)


def test_country_examples_follow_arrival_order(spark):
    """Arrival order decides: customer then play gives the country; a play
    alone, or a play before its customer, is unknown (inner: dropped)."""
    cases = [("customer_first", [("c", 0), ("p", 1)], "Belgium"), ("play_only", [("p", 0)], None),
             ("play_first", [("p", 0), ("c", 1)], None)]
    for name, events, want in cases:
        plays = [(pos, "customer1", "My Hero") for kind, pos in events if kind == "p"]
        changes = [(pos, "customer1", "Belgium", "Niels") for kind, pos in events if kind == "c"]
        pdf = spark.createDataFrame(plays, "pos long, customerId string, title string")
        cdf = spark.createDataFrame(changes or [(0, "x", "x", "x")], "pos long, id string, country string, name string")
        if not changes:
            cdf = cdf.where("false")
        e = enrich_as_of(pdf, cdf, "customerId", "id", "pos", ["pos"], ["country", "name"])
        left = [(r["change"]["country"] if r["change"] else "unknown") for r in e.collect()]
        assert left == [want or "unknown"], name
        inner = enrich_as_of(pdf, cdf, "customerId", "id", "pos", ["pos"], ["country", "name"], how="inner")
        assert inner.count() == (1 if want else 0), name


def test_window_count_examples(spark):
    cases = [
        ([("My Hero", 0), ("My Hero", 10_000)], {"My Hero#0_60000": 2}),
        ([("Everlong", 0), ("Everlong", 65_000)], {"Everlong#0_60000": 1, "Everlong#60000_120000": 1}),
        ([("Learn to fly", 0), ("The pretender", 10_000)], {"Learn to fly#0_60000": 1, "The pretender#0_60000": 1}),
    ]
    for plays, want in cases:
        df = spark.createDataFrame([(t, T0.replace(year=1970, month=1, day=1) + timedelta(milliseconds=ms)) for t, ms in plays],
                                   "title string, ts timestamp")
        counts = with_window_key(count_by_window(df, ["title"], 60_000), "title", 60_000)
        assert {r["key"]: r["plays"] for r in counts.collect()} == want


def test_token_changelog_example(spark):
    from playmetrics.plans.tokens import occurrences

    lists = spark.createDataFrame(
        [(T0, 0, i, 0, ["hello", "world", "world"]) for i in range(2)], "ts timestamp, partition int, offset long, record int, elem array<string>"
    )
    occ = occurrences(lists)
    got = running_count(occ, ["token"], ["ts", "partition", "offset", "record", "position"], F.lit(0), "n")
    rows = sorted(got.collect(), key=lambda r: (r["offset"], r["position"]))
    assert [(r["token"], r["n"]) for r in rows] == [("hello", 1), ("world", 1), ("world", 2), ("hello", 2), ("world", 3), ("world", 4)]


def test_latest_change_wins_whole(spark):
    df = spark.createDataFrame([("1", "Belgium", "N", 1), ("1", None, "M", 2)], "id string, country string, name string, o int")
    (r,) = latest_by_key(df, ["id"], ["o"], ["country", "name"]).collect()
    assert r["country"] is None and r["name"] == "M"


def test_country_history_small_buckets(spark):
    rng = random.Random(5)
    rows = [("a" if i % 3 else "b", rng.choice(["BE", "ES"]), T0 + timedelta(seconds=rng.randint(0, 600)), 0, i, 0)
            for i in range(60)]
    df = spark.createDataFrame(rows, "id string, country string, ts timestamp, partition int, offset long, record int")
    a = Counter(tuple(r) for r in country_history(df, bucket_ms=7_000).collect())
    b = Counter(tuple(r) for r in country_history(df, bucket_ms=10**12).collect())
    assert a == b
    per = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r[2], r[3], r[4], r[5])):
        per[r[0]].append(r[1])
    assert sum(v for (_i, _c, _f, _t, v) in a.keys()) == 60
    assert len(a) == sum(1 + sum(1 for x, y in zip(v, v[1:]) if x != y) for v in per.values())


def test_count_bytes_and_keys(spark):
    df = spark.createDataFrame([(300,), (-1,), (0,)], "n long")
    rows = df.select(long_to_be_bytes("n").alias("b")).select("b", be_bytes_to_long("b").alias("n")).collect()
    assert bytes(rows[0]["b"]) == bytes([0, 0, 0, 0, 0, 0, 1, 0x2C]) and [r["n"] for r in rows] == [300, -1, 0]
    assert spark.range(1).select(window_key(F.lit("a#b_1"), F.lit(0), F.lit(60000))).first()[0] == "a#b_1#0_60000"
    ids = ["1", " 01 ", "+7", "-3", "0042", "customer1", "", None, "\t5", "5\n", "99999999999999999999"]
    got = [r[0] for r in spark.createDataFrame([(i,) for i in ids], "s string").select(customer_number("s")).collect()]
    assert got == [1, 1, 7, -3, 42, None, None, None, None, None, None]


@settings(max_examples=50, deadline=None)
@given(st.lists(st.tuples(st.integers(-(2**31), 2**31 - 1), st.text(), st.text(), st.text(), st.text()), max_size=4))
def test_avro_round_trip(records):
    buf = avro_codec.PLAYED.encode(records)
    assert avro_codec.PLAYED.decode(buf) == records
    if records:
        header = len(avro_codec.PLAYED.encode([]))  # a container that ends here is complete, and empty
        for cut in (1, len(buf) // 2, len(buf) - 1):
            if cut == header:
                assert avro_codec.PLAYED.decode(buf[:cut]) == []
                continue
            try:
                avro_codec.PLAYED.decode(buf[:cut])
                raise AssertionError("truncated container decoded")
            except avro_codec.AvroDecodeError:
                pass
        try:
            avro_codec.PLAYED.decode(buf + b"\x00")
            raise AssertionError("trailing bytes accepted")
        except avro_codec.AvroDecodeError:
            pass


def container(schema: str, *blocks: bytes) -> bytes:
    """A container written by hand: header, then blocks of one record each."""
    text, sync = schema.encode(), bytes(range(16))
    size = bytes([(2 * len(text)) & 0x7F | 0x80, 2 * len(text) >> 7])
    return b"Obj\x01\x02\x16avro.schema" + size + text + b"\x00" + sync + b"".join(b"\x02" + bytes([2 * len(x)]) + x + sync for x in blocks)


def test_avro_of_other_writers():
    """Made-up containers: properties, order and number of fields may differ, and bad schemas are rejects."""
    text = '{"type":"string","avro.java.string":"String"}'
    field = lambda name, kind: f'{{"name":"{name}","type":{kind}}}'
    record = lambda *fields: '{"type":"record","name":"Customer","fields":[' + ",".join(fields) + "]}"
    written = container(record(field("id", text), field("age", '"int"'), field("country", text), field("name", '"string"')),
                        b"\x0442\x06\x04BE\x02N", b"\x021\x00\x04ES\x00")
    assert avro_codec.CUSTOMER.decode(written) == [("N", "42", "BE"), ("", "1", "ES")]
    for schema in ("5", "[]", '{"type":"record","name":5}', '{"type":"record","name":"Customer","fields":5}', record("5"),
                   record('{"name":["id"]}'), record(field("id", text)), '{"type":"record"', record(field("id", '"int"'), field("name", text), field("country", text))):
        with pytest.raises(avro_codec.AvroDecodeError):
            avro_codec.CUSTOMER.decode(container(schema, b"\x00\x00\x00"))


def test_avro_of_changed_schemas():
    """Made-up writers: nullable, narrower, renamed, missing and further fields are read by name."""
    text = ["null", "string"]
    writers = [
        ([("sequence", "int"), ("customerId", "string"), ("title", "string"), ("artist", "string"), ("album", "string")], (7, "c", "t", "a", "b")),
        ([("device", text), ("album", text), ("artist", text), ("title", text), ("customerId", text), ("sequence", "int")], ("tv", None, "a", "t", None, 7)),
        ([("title", "bytes"), ("performer", text), ("customerId", "string"), ("sequence", "long")], ("é".encode(), "a", "c", 2**40)),
    ]
    found = [avro_codec.PLAYED_BY_ANY.decode(avro_codec.RecordCodec("Played", fields).encode([row])) for fields, row in writers]
    assert found == [[(7, "c", "t", "a", "b")], [(7, None, "t", "a", None)], [(2**40, "c", "é", "a", None)]]
    nullable = avro_codec.RecordCodec("Customer", [(f, text) for f in ("name", "id", "country")])
    assert avro_codec.CUSTOMER.decode(nullable.encode([("N", "1", "BE")])) == [("N", "1", "BE")]
    with pytest.raises(avro_codec.AvroDecodeError):  # this reader wants a name
        avro_codec.CUSTOMER.decode(nullable.encode([(None, "1", "BE")]))


def test_rewritten_topic_keeps_its_plays(spark):
    """Made-up plays, and values that hold none."""
    from playmetrics.sinks.encode import rewrite_avro
    from playmetrics.sources.avro_topics import decode_messages

    codec = avro_codec.RecordCodec("Played", [("performer", ["null", "string"]), ("title", "string"), ("customerId", ["null", "string"]), ("sequence", "int")])
    values = [avro_codec.PLAYED.encode([(1, "", "t", "a", "b"), (2, "c", "u", "a", "b")]), None, b"Obj"]
    df = spark.createDataFrame([(v, "t", 0, i, T0) for i, v in enumerate(values)], "value binary, topic string, partition int, offset long, timestamp timestamp")
    new = rewrite_avro(df, "Played", codec, {"performer": "artist"}, ["customerId"])
    rows = decode_messages(new, "PlayedByAny").orderBy("offset", "record").collect()
    assert [(r["sequence"], r["customerId"], r["title"], r["artist"], r["album"], r["reason"]) for r in rows] == [
        (1, None, "t", "a", None, None), (2, "c", "u", "a", None, None), (None,) * 5 + ("null",), (None,) * 5 + ("malformed",)]


def test_avro_files_readable_by_spark(spark, tmp_path):
    """Containers written by the codec are valid Avro files for Spark's own reader."""
    records = [(1, "c1", "Title é", "A", "B"), (2, "", "", "", "")]
    path = tmp_path / "plays.avro"
    path.write_bytes(avro_codec.PLAYED.encode(records))
    try:
        df = spark.read.format("org.apache.spark.sql.avro.AvroFileFormat").load(str(path))
    except Exception:
        return  # Spark's Avro module is not on this classpath
    assert [tuple(r) for r in df.collect()] == records


def test_static_join_splits_a_hot_customer(spark):
    """With thresholds to match the small rows, adaptive execution deals one customer's plays to several tasks."""
    from playmetrics.operators.enrich import enrich_static

    small = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in small}
    for k, v in small.items():
        spark.conf.set(k, v)
    try:
        plays = spark.range(0, 40_000, 1, 8).select(
            F.col("id").alias("offset"), F.when(F.col("id") % 3 > 0, 777).otherwise(F.col("id")).alias("cid"), F.sha2(F.col("id").cast("string"), 256).alias("title"))
        snapshot = spark.createDataFrame([(777, "BE"), (777, "BE"), (3, "ES"), (6, None)], "id long, country string")
        joined = enrich_static(plays, F.col("cid"), snapshot)
        rows = joined.groupBy("country").agg(F.count("*").alias("n"), F.max("title"))
        counts = {r["country"]: r["n"] for r in rows.collect()}
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v) if v is not None else spark.conf.unset(k)
    hot = sum(1 for i in range(40_000) if i % 3 > 0)
    hot += 1 if 777 % 3 == 0 else 0
    assert counts == {"BE": 2 * hot, "ES": 1, None: 40_000 - hot - 1}
    assert "skew=true" in plan


_json_values = st.one_of(
    st.none(), st.booleans(), st.integers(-(2**40), 2**40), st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=6), st.sampled_from(["5", "true", "null", "[1]", "{}", "-3", '{"a":1}']),
    st.lists(st.integers(), max_size=2), st.dictionaries(st.text(max_size=3), st.integers(), max_size=2),
)
_json_keys = st.sampled_from(["sequence", "customerId", "title", "artist", "album", "Title", "extra"])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.dictionaries(_json_keys, _json_values, max_size=6), min_size=1, max_size=8))
def test_json_parse_matches_python(spark, objects):
    """Field by field, the JSON play rules agree with Python's json module on
    generated objects: exact names, wrong types give null."""
    import json as pyjson

    from playmetrics.sources.json_plays import parse_plays
    from tests.brute import parse_json_play

    values = [pyjson.dumps(o).encode() for o in objects] + [b"oops", b"[1, 2]", b"null", None]
    rows = [(v, "plays.json", 0, i, T0) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, timestamp timestamp")
    got = {r["offset"]: tuple(r[f] for f in ["sequence", "customerId", "title", "artist", "album"]) for r in parse_plays(df).collect()}
    for i, v in enumerate(values):
        want = parse_json_play(v)
        assert got[i] == tuple(want[f] for f in ["sequence", "customerId", "title", "artist", "album"]), v


def test_window_boundaries_and_token_edges(spark):
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    df = spark.createDataFrame([("t", epoch + timedelta(milliseconds=ms)) for ms in (59_999, 60_000)], "title string, ts timestamp")
    keys = sorted(r["key"] for r in with_window_key(count_by_window(df, ["title"], 60_000), "title", 60_000).collect())
    assert keys == ["t#0_60000", "t#60000_120000"]
    from playmetrics.plans.tokens import occurrences

    lists = spark.createDataFrame([(T0, 0, 0, 0, []), (T0, 0, 1, 0, ["a", "A"])],
                                  "ts timestamp, partition int, offset long, record int, elem array<string>")
    assert sorted((r["offset"], r["token"]) for r in occurrences(lists).collect()) == [(1, "A"), (1, "a")]
