"""The skew-safe lookup join and the dense index against brute force."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from encore.operators.ids import dense_ids, ordered_index
from encore.operators.joins import lookup_join


def _sorted(rows):
    return sorted((tuple(row) for row in rows), key=lambda r: tuple(repr(v) for v in r))


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(3)
    # one hot key holds about a third of the rows; NULL keys are mixed in
    keys = ["hot"] * 600 + [f"k{rng.randrange(300)}" for _ in range(1100)] + [None] * 60 + ["missing"] * 40
    rng.shuffle(keys)
    facts = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "row long, key string")
    dim = spark.createDataFrame(
        [("hot", "H")] + [(f"k{i}", f"v{i}") for i in range(0, 300, 2)], "key string, value string"
    )
    return facts, dim


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("broadcast_rows", [0, 1_000])
def test_lookup_join_equals_plain_join(skewed, how, broadcast_rows):
    facts, dim = skewed
    got = lookup_join(facts, dim, "key", how, hot_keys=4, broadcast_rows=broadcast_rows)
    want = facts.join(dim, "key", how)
    cols = sorted(want.columns)
    assert _sorted(got.select(*cols).collect()) == _sorted(want.select(*cols).collect())


def test_ordered_index_is_dense_and_ordered(spark):
    rng = random.Random(5)
    values = [f"v{rng.randrange(10_000):05d}" for _ in range(3_000)]
    df = spark.createDataFrame([(v,) for v in values], "value string").repartition(7)
    ids = dense_ids(df, "value", "id").collect()
    expected = {v: i for i, v in enumerate(sorted(set(values)))}
    assert {r["value"]: r["id"] for r in ids} == expected


def test_ids_do_not_depend_on_layout(spark):
    rows = [(f"key-{i % 97}", i) for i in range(2_000)]
    first = spark.createDataFrame(rows, "k string, n long").repartition(3)
    second = spark.createDataFrame(list(reversed(rows)), "k string, n long").repartition(11)
    a = sorted(dense_ids(first, "k", "id").collect())
    b = sorted(dense_ids(second, "k", "id").collect())
    assert a == b


def test_ordered_index_on_several_columns(spark):
    rows = [(i % 5, (i * 7) % 13) for i in range(200)]
    df = spark.createDataFrame(rows, "a int, b int")
    indexed = ordered_index(df, [F.desc("a"), F.asc("b")], "idx").orderBy("idx").collect()
    assert [r["idx"] for r in indexed] == list(range(200))
    assert [(r["a"], r["b"]) for r in indexed] == sorted(rows, key=lambda t: (-t[0], t[1]))
