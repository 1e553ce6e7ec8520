"""End-to-end checks on the hand-made catalogue and logs of ``fixtures``."""

from __future__ import annotations

import pytest

from encore.operators import catalogue, evaluation, plays, popularity
from fixtures import TEST, TRAIN, plays_df, rows_of, tracks_df


@pytest.fixture(scope="module")
def tiny(spark):
    return tracks_df(spark), plays_df(spark, TRAIN), plays_df(spark, TEST)


def test_dense_ids_follow_key_order(tiny):
    tracks, _, _ = tiny
    ids = catalogue.track_dense_ids(tracks)
    assert rows_of(ids, "track_key", "track_id") == [("A", 0), ("B", 1), ("C", 2), ("m3", 3)]


def test_play_counts_drop_orphans(tiny):
    tracks, train, _ = tiny
    counts = plays.track_play_counts(train, tracks)
    assert rows_of(counts, "track_key", "plays") == [("A", 4), ("B", 2), ("m3", 2)]


def test_top_n_breaks_ties_by_key(tiny):
    tracks, train, _ = tiny
    top = popularity.popularity_top_n(train, tracks)
    assert rows_of(top, "rank", "track_key", "plays") == [(1, "A", 4), (2, "B", 2), (3, "m3", 2)]


def test_matrix_merges_msids_sharing_a_key(tiny):
    tracks, train, _ = tiny
    matrix = plays.interaction_matrix(train, tracks)
    assert rows_of(matrix, "user_id", "track_key", "plays") == [
        (1, "A", 3), (1, "B", 1), (2, "A", 1), (2, "m3", 2), (3, "B", 1)
    ]


def test_ground_truth_keeps_orphan_only_users(tiny):
    tracks, _, test = tiny
    truth = evaluation.ground_truth(test, tracks)
    assert rows_of(truth, "user_id", "truth", "n_plays") == [
        (1, ["A", "m3"], 2), (2, ["B"], 2), (4, ["C", "m3"], 2), (5, [], 0)
    ]


def test_cold_users(tiny):
    _, train, test = tiny
    assert rows_of(evaluation.cold_start_users(train, test), "user_id") == [(4,), (5,)]


def test_popularity_metrics_for_all_and_cold_users(tiny):
    tracks, train, test = tiny
    ranking = popularity.popularity_top_n(train, tracks)
    scores = evaluation.evaluate_shared_list(ranking, test, tracks, ks=(1, 2, 3))
    everyone = evaluation.cohort_summary(scores, evaluation.test_users(test), ks=(1, 2, 3))
    got = {r["k"]: (r["n_users"], round(r["map"], 6), round(r["ndcg"], 6)) for r in everyone.collect()}
    assert got == {1: (4, 0.25, 0.25), 2: (4, 0.25, 0.311019), 3: (4, 0.375, 0.464306)}
    cold = evaluation.cohort_summary(
        scores, evaluation.cold_start_users(train, test), ks=(3,), keep_empty=False
    )
    assert [(r["n_users"], round(r["map"], 6), round(r["ndcg"], 6)) for r in cold.collect()] == [
        (2, 0.083333, 0.153287)
    ]


def test_no_cold_users_gives_no_cold_row(spark, tiny):
    tracks, train, _ = tiny
    warm_test = plays_df(spark, {1: ["m1"], 2: ["m4"]})
    ranking = popularity.popularity_top_n(train, tracks)
    scores = evaluation.evaluate_shared_list(ranking, warm_test, tracks, ks=(3,))
    cold = evaluation.cohort_summary(
        scores, evaluation.cold_start_users(train, warm_test), ks=(3,), keep_empty=False
    )
    assert cold.count() == 0


def test_repeated_catalogue_rows_do_not_multiply_plays(spark, tiny):
    _, train, _ = tiny
    doubled = tracks_df(spark, [("m1", "A"), ("m1", "A"), ("m2", "A"), ("m3", None), ("m4", "B"), ("m4", "B")])
    counts = plays.track_play_counts(train, doubled)
    assert rows_of(counts, "track_key", "plays") == [("A", 4), ("B", 2), ("m3", 2)]
    resolved = plays.resolve_plays(train, doubled)
    assert resolved.count() == train.count()


def test_empty_string_mbid_is_a_real_key(spark):
    tracks = tracks_df(spark, [("m1", ""), ("m2", None), ("m2", "Z"), ("m3", None)])
    keys = rows_of(catalogue.catalogue_keys(tracks), "recording_msid", "track_key")
    assert keys == [("m1", ""), ("m2", "Z"), ("m3", "m3")]
    ids = rows_of(catalogue.track_dense_ids(tracks), "track_key", "track_id")
    assert ids == [("", 0), ("Z", 1), ("m3", 2)]


def test_exact_text_matching(spark):
    tracks = tracks_df(spark, [("abc", None)])
    log = plays_df(spark, {1: ["abc", "ABC", "abc "]})
    resolved = rows_of(plays.resolve_plays(log, tracks), "recording_msid", "track_key")
    assert resolved == [("ABC", None), ("abc", "abc"), ("abc ", None)]
