"""Embedding groups against all pairs."""

from __future__ import annotations

import math

import numpy as np

from playmetrics.llm import vectors


def brute(rows, threshold):
    def unit(v):
        if v is None or any(x is None or not math.isfinite(x) for x in v) or not any(v):
            return None
        return np.array(v, float) / np.linalg.norm(np.array(v, float))

    units = [None if label is None else unit(v) for _, v, label in rows]
    n = len(rows)
    linked = [[j for j in range(n) if j != i and units[i] is not None and units[j] is not None and rows[i][2] == rows[j][2]
               and len(units[i]) == len(units[j]) and units[i] @ units[j] >= threshold] for i in range(n)]
    out = {}
    for i in range(n):
        seen, todo = {i}, [i]
        while todo:
            for j in linked[todo.pop()]:
                if j not in seen:
                    seen.add(j)
                    todo.append(j)
        out[rows[i][0]] = (len(linked[i]), min(rows[j][0] for j in seen))
    return out


def test_links_and_groups(spark):
    rng = np.random.default_rng(3)
    rows = []
    for group in range(120):
        base = rng.normal(size=16)
        for copy in range(1 + group % 4):
            rows.append((base + rng.normal(size=16) * 0.08, group % 3))
    crowd = rng.normal(size=16)
    rows += [(crowd + rng.normal(size=16) * 0.1, 0) for _ in range(300)]
    rows += [(rows[5][0], rows[5][1])] * 3 + [(rows[5][0], None), (np.zeros(16), 1), (np.full(16, np.nan), 1)]
    table = [(i, [float(np.float32(x)) for x in v], label) for i, (v, label) in enumerate(rows)]
    table += [(len(table), None, 1), (len(table) + 1, [1.0, None], 1), (len(table) + 2, [], 0)]
    want = brute(table, 0.93)
    docs = spark.createDataFrame(table, "vec_id long, embedding array<float>, label int")
    got = {r["vec_id"]: r for r in vectors.similar_vectors(docs).collect()}
    assert got.keys() == want.keys()
    assert all(got[i]["n_links"] <= n for i, (n, _) in want.items())
    found, links = sum(r["n_links"] for r in got.values()), sum(n for n, _ in want.values())
    assert found >= 0.98 * links and found % 2 == 0
    assert np.mean([got[i]["component_id"] == c for i, (_, c) in want.items()]) > 0.97
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got.values())


def test_nothing_to_compare(spark):
    schema = "vec_id long, embedding array<float>, label int, id string"
    assert vectors.similar_vectors(spark.createDataFrame([], schema)).count() == 0
    alone = vectors.similar_vectors(spark.createDataFrame([(4, None, 1, "x"), (5, [0.0, 0.0], 1, "x")], schema)).collect()
    assert [tuple(r) for r in sorted(alone)] == [(4, 0, 4, True), (5, 0, 5, True)]
