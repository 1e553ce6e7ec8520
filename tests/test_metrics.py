"""Single-user metric cases and a differential check against MLlib's RankingMetrics."""

from __future__ import annotations

import random

import pytest
from pyspark.mllib.evaluation import RankingMetrics

from encore.operators import evaluation

# (ranking, test plays, k, AP set, NDCG set, AP list, NDCG list)
CASES = [
    ([1, 2, 3], [1, 3], 3, 0.833333, 0.919721, 0.833333, 0.919721),
    ([1, 2], [1, 2, 3, 4], 2, 1.0, 1.0, 0.5, 1.0),
    ([1, 2, 3], [1, 1, 3], 3, 0.833333, 0.919721, 0.555556, 0.703918),
    ([1], [1, 2, 3], 3, 0.333333, 0.469279, 0.333333, 0.469279),
    ([4, 5], [1], 2, 0.0, 0.0, 0.0, 0.0),
    ([1, 2], [], 2, 0.0, 0.0, 0.0, 0.0),
    ([], [1], 2, 0.0, 0.0, 0.0, 0.0),
]


def _frames(spark, cases):
    recs, truth = [], []
    for user, (ranking, played, *_rest) in enumerate(cases):
        recs += [(user, rank, str(item)) for rank, item in enumerate(ranking, start=1)]
        counts = {}
        for item in played:
            counts[str(item)] = counts.get(str(item), 0) + 1
        truth += [(user, item, n) for item, n in counts.items()] or [(user, None, 1)]
    recs_df = spark.createDataFrame(recs, "user_id bigint, rank int, track_key string")
    truth_df = spark.createDataFrame(truth, "user_id bigint, track_key string, plays bigint")
    return recs_df, truth_df


@pytest.mark.parametrize("convention", [evaluation.SET, evaluation.LIST])
def test_single_user_cases(spark, convention):
    for index, case in enumerate(CASES):
        recs, truth = _frames(spark, [case])
        ranked = evaluation.rank_in_user_lists(truth, recs)
        row = evaluation.per_user_scores(ranked, (case[2],), convention).collect()[0]
        want_ap, want_ndcg = (case[3], case[4]) if convention == evaluation.SET else (case[5], case[6])
        assert round(row["ap"], 6) == pytest.approx(want_ap, abs=1e-6), index
        assert round(row["ndcg"], 6) == pytest.approx(want_ndcg, abs=1e-6), index


def test_means_match_mllib_ranking_metrics(spark):
    rng = random.Random(7)
    cases = []
    for _ in range(40):
        ranking = rng.sample(range(30), rng.randint(0, 12))
        played = rng.sample(range(30), rng.randint(1, 8))
        cases.append((ranking, played, 0, 0, 0, 0, 0))
    recs, truth = _frames(spark, cases)
    ks = (1, 3, 5, 10)
    scores = evaluation.per_user_scores(evaluation.rank_in_user_lists(truth, recs), ks)
    ours = {r["k"]: (r["map"], r["ndcg"]) for r in evaluation.cohort_summary(scores, ks=ks).collect()}
    pairs = spark.sparkContext.parallelize(
        [([str(i) for i in ranking], [str(i) for i in set(played)]) for ranking, played, *_ in cases]
    )
    reference = RankingMetrics(pairs)
    for k in ks:
        assert ours[k][0] == pytest.approx(reference.meanAveragePrecisionAt(k), abs=1e-9)
        assert ours[k][1] == pytest.approx(reference.ndcgAt(k), abs=1e-9)
