"""Nearest neighbours against brute force on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from encore.llm import prefix_forest
from encore.llm.prefix_forest import nearest_vectors

VECTORS = "vec_id long, embedding array<float>, id string, score int"


def _search(spark, rows, k=20, every=10):
    vectors = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], VECTORS)
    found = {}
    for r in nearest_vectors(vectors, vectors.where(f"vec_id % {every} = 0"), k).orderBy("query_id", "rank").collect():
        near = found.setdefault(r["query_id"], [])
        near.append((r["vec_id"], r["score"]))
        assert r["rank"] == len(near)
    return found


@pytest.mark.parametrize("block_rows", [100_000, 300])
def test_recall_and_scores(spark, monkeypatch, block_rows):
    monkeypatch.setattr(prefix_forest, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(5)
    scattered = rng.normal(size=(900, 32)) * rng.uniform(0.5, 2, size=(900, 1))
    grouped = np.repeat(rng.normal(size=(30, 32)), 30, axis=0) + rng.normal(size=(900, 32)) * 0.1
    stored = np.concatenate([scattered, grouped]).astype(np.float32)
    found = _search(spark, list(enumerate(stored.tolist())))
    vectors = stored.astype(float)
    products = vectors @ vectors.T
    np.fill_diagonal(products, -np.inf)
    assert len(found) == 180
    hits = 0
    for query, near in found.items():
        want = set(np.argsort(-products[query])[:20].tolist())
        hits += len(want & {i for i, _ in near})
        assert [s for _, s in near] == pytest.approx([products[query, i] for i, _ in near], abs=1e-12)
        assert near == sorted(near, key=lambda row: (-row[1], row[0])) and len(near) == 20
    assert hits >= 0.9 * 20 * len(found)


def test_ties_and_odd_vectors(spark):
    copies = [(n, [1.0, 2.0, 3.0]) for n in range(100, 400)]
    odd = [None, [], [0.0] * 3, [float("nan"), 1.0, 1.0], [float("inf"), 1.0, 1.0], [None, 1.0, 1.0]]
    rows = copies + [(500 + 10 * n, v) for n, v in enumerate(odd)] + [(None, [1.0, 2.0, 3.0])]
    rows += [(700, [5.0, 1.0]), (710, [1.0, 4.0]), (800, [7.0])]
    found = _search(spark, rows)
    assert set(found) == {*range(100, 400, 10), 700, 710}
    for query in range(100, 400, 10):
        assert [i for i, _ in found[query]] == [i for i in range(100, 122) if i != query][:20]
    assert found[700] == [(710, 9.0)] and found[710] == [(700, 9.0)]


def test_repeated_ids_and_empty_table(spark):
    rows = [(0, [2.0, 0.0]), (0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [3.0, 1.0]), (1, [3.0, 1.0]), (2, [-1.0, 5.0])]
    assert _search(spark, rows) == {0: [(1, 3.0), (1, 3.0), (2, -1.0)]}
    assert _search(spark, []) == {}
