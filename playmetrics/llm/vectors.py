"""Near-duplicate embeddings by an inverted multi-index.

Each half of the vectors has its own codebook; a pair of codes names a cell of the
product grid.  A vector is stored in its nearest cell and looks for partners in the cells
a multi-sequence traversal reaches first.  How many it visits is set from probes at known
similarity, so that the wanted recall holds.  Partners found are verified by cosine in
double precision, a block of vectors against another at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.llm.components import connected_components
from playmetrics.session import saved

SAMPLE = 20_000  # vectors that the codebooks are fitted on, whatever the size of the table
PER_CELL = 256
BLOCK = 128


def _directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1), 0)


def _codebook(points: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    centres = points[rng.choice(len(points), size, replace=len(points) < size)]
    for _ in range(rounds):
        nearest = _distances(points, centres).argmin(1)
        counts = np.bincount(nearest, minlength=size)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def nearest_cells(vectors: np.ndarray, books: tuple[np.ndarray, np.ndarray], count: int) -> np.ndarray:
    """The `count` nearest cells of each vector, nearest first.

    With both code lists sorted by distance, the cell at places (i, j) has (i+1)(j+1)-1
    nearer ones, so only places with (i+1)(j+1) <= count can be among the first `count`.
    """
    half, size = books[0].shape[1], len(books[0])
    count = min(count, size * size)
    sides = [_distances(vectors[:, :half], books[0]), _distances(vectors[:, half:], books[1])]
    codes = [s.argsort(axis=1, kind="stable") for s in sides]
    i, j = np.array([(i, j) for i in range(size) for j in range(min(size, count // (i + 1)))]).T
    rows = np.arange(len(vectors))[:, None]
    first, second = codes[0][:, i], codes[1][:, j]
    order = (sides[0][rows, first] + sides[1][rows, second]).argsort(axis=1, kind="stable")[:, :count]
    return first[rows, order] * size + second[rows, order]


def visits_needed(sample: np.ndarray, books: tuple[np.ndarray, np.ndarray], threshold: float, recall: float, rng: np.random.Generator) -> int:
    """Cells to visit so that partners with similarities spread from `threshold` to 1 are met with `recall`."""
    base = sample[rng.choice(len(sample), 1000)]
    aside = rng.normal(size=base.shape)
    aside = _directions(aside - (aside * base).sum(1, keepdims=True) * base)
    cosine = rng.uniform(threshold, 1, (len(base), 1))
    home = nearest_cells(base * cosine + aside * np.sqrt(1 - cosine**2), books, 1)
    count, cells = 4, len(books[0]) ** 2
    while count < cells and (nearest_cells(base, books, count) == home).any(1).mean() < recall:
        count = min(cells, count + max(1, count // 4))
    return count


def _local_links(linked: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At most len(a) + len(b) links with the components of the block's links."""
    left, right = np.where(linked.any(1), a, np.iinfo(np.int64).max), np.full(len(b), np.iinfo(np.int64).max)
    top = np.iinfo(np.int64).max
    while True:
        new_right = np.minimum(right, np.where(linked, left[:, None], top).min(0, initial=top))
        new_left = np.minimum(left, np.where(linked, new_right[None, :], top).min(1, initial=top))
        if (new_left == left).all() and (new_right == right).all():
            break
        left, right = new_left, new_right
    ids, roots = np.concatenate((a, b)), np.concatenate((left, right))
    real = (roots != top) & (roots != ids)
    return ids[real], roots[real]


def _blocks(rows: DataFrame, names: str) -> DataFrame:
    """Rows of one (label, cell) in lists of about BLOCK."""
    key = ["label", "cell"]
    sizes = rows.groupBy(key).count().transform(saved)
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("count") / BLOCK))
    return rows.join(sizes, key).groupBy(*key, part.alias("part")).agg(
        F.collect_list(F.struct("id", "copies", "home", "cells", "vector")).alias(names)).drop("part")


def similar_vectors(vectors: DataFrame, threshold: float = 0.93, recall: float = 0.99) -> DataFrame:
    """`vec_id`, `n_links`, `component_id` and `kept` for every row of `vectors` (vec_id, embedding, label).

    Two vectors are linked if their labels are equal and their cosine is at least
    `threshold`.  Links found are exact; of all links about `recall` or more are found.
    Vectors that are null, zero, hold null or non-finite components, lack a label or have
    another length than most link with nothing: they stay, alone.  Equal vectors of a
    label are compared once, as a class, and each copy counts as a link.
    """
    spark = vectors.sparkSession
    usable = F.col("label").isNotNull() & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists("embedding", lambda x: x != 0)
    values = F.col("embedding").cast("array<double>")
    rows = vectors.select("vec_id", F.when(usable, F.col("label")).alias("label"), F.when(usable, values).alias("embedding"))
    classes = rows.where("embedding is not null").groupBy("label", "embedding").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")).transform(saved)
    size = classes.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None or size["size"] < 2:
        return _with_groups(rows, None)
    classes = classes.where(F.size("embedding") == size["size"])
    sample = classes.orderBy(F.xxhash64("id")).limit(SAMPLE).select("embedding").toPandas()["embedding"]
    sample = _directions(np.stack(sample.to_numpy()))
    rng = np.random.default_rng(5)
    half = size["size"] // 2
    codes = int(np.clip((size["count"] / PER_CELL) ** 0.5, 4, 1024))
    books = tuple(_codebook(s, codes, rng) for s in (sample[:, :half], sample[:, half:]))
    visits = visits_needed(sample, books, threshold, recall, rng)
    shared = spark.sparkContext.broadcast(books)

    @F.pandas_udf("vector binary, cells array<int>")
    def place(embedding: pd.Series) -> pd.DataFrame:
        points = _directions(np.stack(embedding.to_numpy()))
        cells = np.concatenate([nearest_cells(points[i:i + 1024], shared.value, visits) for i in range(0, len(points), 1024)])
        return pd.DataFrame({"vector": [p.tobytes() for p in points], "cells": list(cells.astype(np.int32))})

    placed = classes.withColumn("p", place("embedding")).select(
        "label", "id", "copies", "p.vector", "p.cells", F.col("p.cells")[0].alias("home")).transform(saved)
    stored = _blocks(placed.withColumn("cell", F.col("home")), "stored")
    asking = _blocks(placed.withColumn("cell", F.explode("cells")), "asking")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows (id, links, null) with links to add, and (id, 0, other) that join components."""
        column = lambda rows, name: np.array([r[name] for r in rows])
        for batch in batches:
            for asks, keeps in zip(batch["asking"], batch["stored"]):
                a, b = column(asks, "id"), column(keeps, "id")
                x, y = (np.frombuffer(b"".join(r["vector"] for r in rows)).reshape(len(rows), -1) for rows in (asks, keeps))
                linked = (x @ y.T >= threshold) & (a[:, None] != b[None, :])
                if not linked.any():
                    continue
                # A partner that doesn't visit this vector's cell itself learns of the link here.
                seen = (np.stack([r["cells"] for r in keeps])[None] == column(asks, "home")[:, None, None]).any(2)
                ids = np.concatenate((a, b))
                links = np.concatenate((linked @ column(keeps, "copies"), column(asks, "copies") @ (linked & ~seen)))
                node, root = _local_links(linked, a, b)
                yield pd.DataFrame({"id": ids[links > 0], "links": links[links > 0], "other": None}).astype({"other": "Int64"})
                yield pd.DataFrame({"id": node, "links": 0, "other": root}).astype({"other": "Int64"})

    found = asking.join(stored, ["label", "cell"]).select("asking", "stored").mapInPandas(compare, "id long, links long, other long").transform(saved)
    roots = connected_components(found.where("other is not null"), "id", "other")
    lowest = roots.groupBy("root").agg(F.min("node").alias("component_id")).transform(saved)
    groups = roots.join(lowest, "root").select(F.col("node").alias("id"), "component_id")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    judged = classes.join(links, "id", "left").join(groups, "id", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id")).transform(saved)
    return _with_groups(rows, judged)


def _with_groups(rows: DataFrame, judged: DataFrame | None) -> DataFrame:
    """Give every row what was found for its class; rows without one stand alone."""
    links: Column = F.lit(None)
    group: Column = F.lit(None)
    if judged is not None:
        rows = rows.join(judged, ["label", "embedding"], "left")
        links, group = F.col("n_links"), F.col("component_id")
    found = rows.select("vec_id", F.coalesce(links, F.lit(0)).cast("long").alias("n_links"), F.coalesce(group, "vec_id").alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every vector of the `embeddings` table."""
    return similar_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
