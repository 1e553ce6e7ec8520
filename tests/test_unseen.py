"""Popularity lists without played tracks, and the ranks of held-out tracks in them, against brute force."""

from __future__ import annotations

import pytest

from encore.operators import personal
from fixtures import rows_of

KEYS = [f"t{i:02d}" for i in range(1, 13)]
PLAYED = {1: ["t01", "t02", "t05"], 2: KEYS, 3: ["t12"], 4: KEYS[:9] + KEYS[10:], 9: ["t03"]}
HELD = {1: ["t01", "t03", "t06", "t07"], 2: ["t04"], 3: ["t01", "t12"], 4: ["t10"], 5: ["t02", "t04", "new"]}


def _pairs(spark, listens):
    return spark.createDataFrame([(u, k) for u, ks in listens.items() for k in ks], "user_id long, track_key string")


@pytest.mark.parametrize("n", [1, 3, 100])
def test_lists_and_hits_match_brute_force(spark, n):
    ranking = spark.createDataFrame(list(enumerate(KEYS, 1)), "rank int, track_key string")
    matrix, held = _pairs(spark, PLAYED), _pairs(spark, HELD)
    lists = {u: [k for k in KEYS if k not in PLAYED.get(u, [])][:n] for u in HELD}
    got = personal.rerank_unseen(ranking, matrix, held, n)
    assert rows_of(got, "user_id", "rank", "track_key") == sorted(
        (u, rank, k) for u, keys in lists.items() for rank, k in enumerate(keys, 1)
    )
    ranked = personal.rank_among_unseen(held.selectExpr("*", "1 as plays"), ranking, matrix, n)
    assert ranked.count() == held.count()
    assert rows_of(ranked.where("rank is not null"), "user_id", "track_key", "rank") == sorted(
        (u, k, rank) for u, keys in lists.items() for rank, k in enumerate(keys, 1) if k in HELD[u]
    )


def test_an_empty_ranking_gives_empty_lists(spark):
    ranking = spark.createDataFrame([], "rank int, track_key string")
    nothing = spark.createDataFrame([], "user_id long, track_key string")
    assert personal.rerank_unseen(ranking, nothing, _pairs(spark, HELD)).count() == 0
