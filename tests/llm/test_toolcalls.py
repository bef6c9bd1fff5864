"""Linking and ordering of tool calls.  All chat turns here are made up for the tests."""

from __future__ import annotations

import json
import random

CALLS = "conv_id long, call_id string, turn long, name string, arguments string, uses array<string>"
RESULTS = "conv_id long, call_id string, turn long, content string, name string"
TOOLS = "name string, parameters array<struct<name: string, type: string, required: boolean>>"


def run(spark, calls, results):
    from playmetrics.llm.toolcalls import tool_messages

    tools = [("find", [("text", "string", True), ("limit", "integer", False)]), ("add", [("of", "array", True)])]
    rows = tool_messages(spark.createDataFrame(calls, CALLS), spark.createDataFrame(results, RESULTS), spark.createDataFrame(tools, TOOLS)).collect()
    last = 10**9
    return sorted(rows, key=lambda r: (r["conv_id"] or 0, last if r["step"] is None else r["step"], r["call_turn"] or 0, r["call_id"] or "", r["part"]))


def test_results_follow_calls_and_calls_follow_what_they_use(spark):
    calls = [
        (1, "c", 1, "add", '{"of": [1, {"b": 2, "a": "é"}]}', ["a", "b"]),
        (1, "b", 3, "find", '{"limit": 3, "text": "x"}', ["a"]),
        (1, "a", 5, "find", '{"text": "y"}', ["gone"]),
        (2, "a", 1, "find", '{"text": "other conversation"}', []),
    ]
    results = [(1, "b", 2, "two", None), (1, "a", 6, "one", None), (1, "c", 9, None, None), (2, "a", 0, "", None)]
    rows = run(spark, calls, results)
    assert [(r["conv_id"], r["call_id"], r["part"], r["step"]) for r in rows] == [
        (1, "a", 0, 0), (1, "a", 1, 0), (1, "b", 0, 1), (1, "b", 1, 1), (1, "c", 0, 2), (1, "c", 1, 2), (2, "a", 0, 0), (2, "a", 1, 0)]
    assert all(r["problems"] == [] for r in rows)
    assert rows[2]["message"] == '{"arguments":{"limit":3,"text":"x"},"id":"b","name":"find","role":"assistant"}'
    assert rows[4]["message"] == '{"arguments":{"of":[1,{"a":"é","b":2}]},"id":"c","name":"add","role":"assistant"}'
    assert json.loads(rows[1]["message"]) == {"content": "one", "id": "a", "role": "tool"}


def test_faults_are_named(spark):
    calls = [
        (1, "a", 1, "find", '{"limit": "3", "more": 1}', None),
        (1, "a", 2, "find", '{"text": "later copy"}', None),
        (1, "b", 1, "find", "[1]", ["c"]), (1, "c", 1, "nothing", '{"text": "x"}', ["b"]),
        (None, "d", 1, "find", '{"text": "x"}', []), (1, None, None, None, None, None),
    ]
    results = [(1, "a", 3, "r", None), (1, "a", 2, "first", None), (1, "z", 4, "stray", None), (None, "d", 2, "r", None)]
    rows = run(spark, calls, results)
    again = [r for r in rows if "repeated id" in r["problems"]]
    assert [(r["call_id"], r["part"], r["call_turn"], r["turn"]) for r in again] == [("a", 1, None, 3), ("a", 0, 2, 2)]
    found = {(r["conv_id"], r["call_id"], r["part"]): r for r in rows if r not in again}
    assert found[1, "a", 0]["problems"] == ["missing: text", "not of type integer: limit", "unknown: more"]
    assert json.loads(found[1, "a", 1]["message"])["content"] == "first"
    assert found[1, "b", 0]["problems"] == ["circular uses", "no result", "arguments are not an object"]
    assert found[1, "c", 0]["problems"] == ["circular uses", "no result", "unknown tool"]
    assert found[1, "z", 1]["problems"] == ["no call"] and found[None, "d", 1]["problems"] == ["no id"]
    assert "no id" in found[None, "d", 0]["problems"] and "no id" in found[1, None, 0]["problems"]


def test_only_exact_repeats_are_left_out(spark):
    call = lambda conv, name, text, turn=1: (conv, name, turn, "find", json.dumps({"text": text}), [])
    calls = [call(1, None, "x"), call(1, None, "y"), call(None, "a", "x"), call(None, "a", "y"), call(None, None, "x"),
             call(2, "a", "x"), call(2, "a", "x"), call(2, "a", "y")]
    results = [(1, None, 2, "r", None), (1, None, 2, "s", None), (2, "a", 2, "r", None), (2, "a", 2, "r", None), (2, "a", 2, "s", None)]
    rows = run(spark, calls, results)
    count = lambda part, *problems: sum(r["part"] == part and r["problems"][:1] == list(problems) for r in rows)
    assert (count(0, "no id"), count(0, "repeated id"), count(0)) == (5, 1, 1)
    assert (count(1, "no id"), count(1, "repeated id"), count(1)) == (2, 1, 1)
    texts = [json.loads(r["message"])["arguments"]["text"] for r in rows if r["part"] == 0]
    assert sorted(texts) == ["x"] * 4 + ["y"] * 3


def test_nothing_is_lost_from_broken_arguments_and_null_contents(spark):
    texts = ['{"text": "cut of', "[1, 2]", '"x"', "", None, "null", '{"text": "a", "text": "b"}', '{"text": null}']
    rows = run(spark, [(1, str(i), i, "find", text, []) for i, text in enumerate(texts)], [(1, "0", 9, None, None)])
    calls = [json.loads(r["message"]) for r in rows if r["part"] == 0]
    assert [c["arguments"] for c in calls] == [*texts[:7], {"text": None}]
    assert ["arguments are not an object" in r["problems"] for r in rows if r["part"] == 0] == [True] * 7 + [False]
    assert [r["message"] for r in rows if r["part"] == 1] == ['{"content":null,"id":"0","role":"tool"}']


def test_a_long_chain_in_the_order_of_the_log_needs_no_rounds(spark):
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("long chain", "")
    rows = run(spark, [(1, f"{i:03}", i, "find", '{"text": "x"}', [f"{i - 1:03}"]) for i in range(500)], [])
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert [r["call_id"] for r in rows] == [f"{i:03}" for i in range(500)]
    assert not any("circular uses" in r["problems"] for r in rows)
    assert len(jobs.getJobIdsForGroup("long chain")) < 60


def circular(uses: dict[str, set[str]]) -> set[str]:
    """Calls that can never run, by running all others one at a time."""
    left = dict(uses)
    while ready := [c for c, used in left.items() if not used & left.keys()]:
        del left[ready[0]]
    return set(left)


def test_random_graphs(spark):
    draw = random.Random(5)
    calls, graphs = [], {}
    for conv in range(40):
        names = [str(i) for i in range(draw.randint(1, 9))]
        back = draw.random() < 0.5  # whether calls may use later ones
        graphs[conv] = {n: {u for u in names if draw.random() < 0.25 and (back or int(u) < int(n))} for n in names}
        calls += [(conv, n, int(n) // 2, "find", '{"text": "x"}', sorted(graphs[conv][n])) for n in names]
    rows = run(spark, calls, [])
    for conv, uses in graphs.items():
        order = [r for r in rows if r["conv_id"] == conv]
        stuck = circular(uses)
        assert {r["call_id"] for r in order if "circular uses" in r["problems"]} == stuck
        place = {r["call_id"]: i for i, r in enumerate(order)}
        assert len(place) == len(uses)
        assert all(place[u] < place[n] for n in uses.keys() - stuck for u in uses[n])


def test_empty_tables(spark):
    assert run(spark, [], []) == []
