"""Exact and near duplicates of texts and vectors against brute force on small rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from encore.llm import embedding_dedup
from encore.llm.components import connected_components
from encore.llm.embedding_dedup import near_vectors
from encore.llm.exact_dedup import exact_duplicates

DOCS = "doc_id long, text string, id string, hash int"


def _smallest_reachable(ids, links):
    part = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(part[a], part[b])
            if part[a] != low or part[b] != low:
                part[a] = part[b] = low
                changed = True
    return part


def _edited_texts():
    """Made-up texts: random words, copies with some words replaced, and odd rows."""
    rng = random.Random(4)
    words = [f"w{n}" for n in range(400)]
    texts = []
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.randrange(20, 150))]
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randrange(0, 6)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    return [*texts, None, "", " \n", "one", "ONE", "one two three", "one  two\tthree", "a b c d e", "A b c d e", "x " * 40_000]


def test_components(spark):
    rng = random.Random(1)
    chain = [(i, i + 1) for i in range(100, 160)]
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(40)] + chain + [(5, 5), (7, None)]
    rows = connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    links = [(a, b) for a, b in links if b is not None and a != b]
    want = _smallest_reachable({i for link in links for i in link}, links)
    assert len(rows) == len(want) and {r["id"]: r["component"] for r in rows} == want


def _weak_hash(text):
    return F.substring(F.md5(text), 1, 1)


@pytest.mark.parametrize("content_hash", [F.md5, _weak_hash])
def test_exact_duplicates(spark, content_hash):
    rows = [(i, t) for i, t in enumerate(_edited_texts())]
    rows += [(200, "a bcde"), (201, "a b c d  e"), (202, "ab cde"), (203, "same"), (203, "same"), (None, "same"), (None, "alone")]
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i is None, i))
    want = sorted(
        (repr(i), repr(min(g)[2]), len(g), min(g)[2] == i, hashlib.sha256(bare.encode()).hexdigest())
        for bare, g in groups.items()
        for _, _, i in g
    )
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in rows], DOCS)
    got = [(repr(r[0]), repr(r[1]), *r[2:]) for r in exact_duplicates(docs, content_hash=content_hash).collect()]
    assert sorted(got) == want


@pytest.mark.parametrize("block_rows", [1_000, 20])
def test_near_vectors_match_all_pairs(spark, monkeypatch, block_rows):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(40, 32))
    vectors = np.concatenate([centres, centres[0] + rng.normal(size=(90, 32)) * 0.12, centres[1:20] * 3, centres[:5]])
    labels = [int(x) for x in rng.integers(0, 2, len(vectors))]
    unit = vectors.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.array(labels)[:, None] == np.array(labels))
    np.fill_diagonal(near, False)
    odd = [None, [0.0] * 32, [float("nan")] * 32, [float("inf")] * 32, [None] * 32, [1.0], []]
    rows = [(i, v.tolist(), k) for i, (v, k) in enumerate(zip(vectors, labels))]
    rows += [(900 + i, v, 1) for i, v in enumerate(odd)] + [(950, vectors[0].tolist(), None)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()
    got = {r["vec_id"]: r for r in found}
    want = _smallest_reachable(range(len(vectors)), list(zip(*np.nonzero(near))))
    assert len(found) == len(rows)
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in got if i >= 900)
    linked = sum(got[i]["n_links"] for i in want)
    assert linked >= 0.99 * near.sum() and all(got[i]["n_links"] <= near[i].sum() for i in want)
    assert sum(got[i]["component_id"] == want[i] for i in want) >= 0.98 * len(want)


def test_copies_lengths_and_odd_ids(spark):
    """Copies of one vector, vectors of two lengths, repeated ids and rows without an id."""
    rng = np.random.default_rng(6)
    long, short = rng.normal(size=(2, 6)), rng.normal(size=(2, 3))
    rows = [(1_000 + n, long[0]) for n in range(3_000)] + [(7, long[0] * 2), (5_000, long[1]), (5_001, long[1])]
    rows += [(20, short[0]), (11, short[0]), (12, short[1]), (None, short[0]), (11, long[1]), (30, short[1]), (30, short[1])]
    table = [(i, v.tolist(), 1) for i, v in rows]
    found = near_vectors(spark.createDataFrame(table, "vec_id long, embedding array<float>, label int")).collect()
    got = sorted((tuple(r) for r in found if r["vec_id"] is None or not 1_000 <= r["vec_id"] < 4_000), key=repr)
    assert {tuple(r)[1:] for r in found if r["vec_id"] and 1_000 <= r["vec_id"] < 4_000} == {(3_000, 7, False)}
    assert got == sorted(
        [
            (7, 3_000, 7, True), (11, 1, 11, True), (20, 1, 11, False), (None, 0, None, True),
            (11, 2, 11, True), (5_000, 2, 11, False), (5_001, 2, 11, False),
            (12, 2, 12, True), (30, 2, 12, False), (30, 2, 12, False),
        ],
        key=repr,
    )
