"""Embedding links against all cosines computed at once."""

import numpy as np
import pandas as pd
import pytest

from attrition.llm import embedding_links
from attrition.llm.embedding_links import CoverTree, link_embeddings, visits


def brute_force(rows, cosine):
    """n_links and component_id by key, for rows (key, vector, label) with usable vectors or None."""
    links = {key: set() for key, _, _ in rows}
    for i, (a, x, label) in enumerate(rows):
        for b, y, other in rows[:i]:
            if x is not None and y is not None and label is not None and label == other and len(x) == len(y):
                if np.dot(x, y) / np.sqrt(np.dot(x, x) * np.dot(y, y)) >= cosine:
                    links[a].add(b), links[b].add(a)
    result = {}
    for start in links:
        seen, queue = {start}, [start]
        while queue:
            for other in links[queue.pop()] - seen:
                seen.add(other), queue.append(other)
        result[start] = (len(links[start]), min(seen))
    return result


@pytest.mark.parametrize("cell_rows", [2000, 12])
def test_equals_brute_force(spark, monkeypatch, cell_rows):
    """Made-up clusters of different density, copies, and vectors that can't be compared."""
    monkeypatch.setattr(embedding_links, "CELL_ROWS", cell_rows)
    draw = np.random.default_rng(8)
    rows = []
    for spread in (0.01, 0.05, 0.1, 0.2, 0.3, 1.0):
        centre = draw.normal(size=6)
        rows += [(centre + spread * draw.normal(size=6), int(draw.integers(2))) for _ in range(60)]
    rows += [(rows[0][0], 0)] * 5 + [(rows[0][0] * 3, 0), (rows[0][0][:5], 0), (rows[1][0], None)]
    rows = [(i * 7 % 1009, x, label) for i, (x, label) in enumerate(rows)]
    bad = [None, [], [0.0] * 6, [1.0, None, 0, 0, 0, 0], [1.0, float("nan"), 0, 0, 0, 0], [float("inf")] * 6]
    table = [(k, x.tolist(), label) for k, x, label in rows] + [(2000 + i, x, 0) for i, x in enumerate(bad)]
    table = [(k, x if x is None else [None if v is None else float(v) for v in x], label) for k, x, label in table]
    df = spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")
    expected = brute_force(rows + [(2000 + i, None, 0) for i in range(len(bad))], 0.93)
    assert {r.vec_id: (r.n_links, r.component_id) for r in link_embeddings(df).collect()} == expected


@pytest.mark.parametrize("kind", ["float", "double"])
def test_links_all_rescaled_copies(spark, monkeypatch, kind):
    """Made-up multiples of one vector per label: they differ by rounding only, and many of them are pivots."""
    monkeypatch.setattr(embedding_links, "CELL_ROWS", 20)
    draw = np.random.default_rng(5)
    rows = []
    for label in range(8):
        vector = draw.normal(size=32)
        rows += [(300 * label + i, (vector * scale).tolist(), label) for i, scale in enumerate(draw.uniform(0.1, 9, 300))]
    found = link_embeddings(spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>, label int")).collect()
    assert {(r.n_links, r.component_id - 300 * r.label) for r in found} == {(299, 0)}


def test_scattered_vectors_share_nodes():
    """Made-up vectors without any structure are compared by a few large products, not one by one."""
    points = np.random.default_rng(3).normal(size=(3000, 64))
    tree = CoverTree(points / np.linalg.norm(points, axis=1, keepdims=True))
    assert sorted(tree.order) == list(range(3000))
    assert max(map(len, tree.levels)) < 30


def test_two_cells_meet_once():
    """Made-up vectors in five cells: of two cells only one is visited from the other."""
    points = np.random.default_rng(4).normal(size=(200, 16))
    cells = [(i, 2.0, 40, str(i), points[i].tolist()) for i in range(5)]
    rows = pd.DataFrame({"key": "a", "node": [str(i) for i in range(200)], "vector": list(points), "weight": 1,
                         "cell": np.arange(200) % 5, "cells": [cells] * 200})
    seen = pd.concat(visits(iter([rows]), 0.5))
    seen = seen[seen["visitor"]]
    ways = set(zip(seen["node"].astype(int) % 5, seen["cell"], strict=True))
    assert ways and not ways & {(b, a) for a, b in ways}


def test_odd_tables(spark):
    rows = [(None, [1.0, 0.0], 1), (4, [1.0, 0.0], 1), (4, [1.0, 0.0], 1)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").selectExpr("*", "1 as node", "2 as kept")
    found = link_embeddings(df)
    assert found.columns == ["vec_id", "embedding", "label", "node", "n_links", "component_id", "kept"]
    assert sorted((r.n_links, r.component_id, r.kept) for r in found.collect()) == [(2, 4, False), (2, 4, True), (2, 4, True)]
    assert link_embeddings(df.limit(0)).count() == 0
