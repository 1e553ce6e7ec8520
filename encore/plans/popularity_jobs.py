"""Jobs over a dataset folder: catalogue, play counts and popularity models.

Each job takes a session and a dataset folder (holding ``tracks``,
``interactions`` and ``interactions_test`` Parquet tables) and returns a
DataFrame; nothing is collected.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import catalogue, evaluation, plays, popularity
from encore.session import shared_root
from encore.sources import (
    read_current,
    read_interactions,
    read_interactions_test,
    read_listening_data,
    read_tracks,
    store_version,
)

K100 = (100,)


def popularity_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAP@k and NDCG@k of the most-played top-100 list on the held-out log.

    Columns: k, n_users, map, ndcg; one row per k in 5, 10, 20, 50, 100.
    """
    data = read_listening_data(spark, data_dir)
    ranking = popularity.popularity_top_n(data.interactions, data.tracks)
    scores = evaluation.evaluate_shared_list(ranking, data.interactions_test, data.tracks)
    return evaluation.cohort_summary(scores)


def fitted_list_location(spark: SparkSession, data_dir: str) -> str:
    """Where the fitted popularity list of a dataset is stored."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/tables/popularity-list-{digest}"


def fit_popularity(tracks: DataFrame, interactions: DataFrame, path: str, n: int = popularity.DEFAULT_N) -> None:
    """Store the ``n`` most-played tracks with their dense ids as the current list at ``path``."""
    ranking = popularity.popularity_top_n(interactions, tracks, n).select("rank", "track_key")
    ids = catalogue.track_dense_ids(tracks)
    store_version(ids.join(F.broadcast(ranking), "track_key").select("rank", "track_key", "track_id"), path)


def serve_popularity(spark: SparkSession, path: str, n: int = popularity.DEFAULT_N) -> DataFrame:
    """The first ``n`` tracks of the current list at ``path``; fails if none was fitted."""
    return popularity.popularity_predict(read_current(spark, path), n)


def popularity_predict(spark: SparkSession, data_dir: str, n: int = popularity.DEFAULT_N) -> DataFrame:
    """Fit and store the popularity list, then serve ``n`` tracks from the stored list."""
    path = fitted_list_location(spark, data_dir)
    fit_popularity(read_tracks(spark, data_dir), read_interactions(spark, data_dir), path)
    return serve_popularity(spark, path, n)


def popularity_cold_start_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-100 list scored at k = 100 on cold users; no row when there are none."""
    data = read_listening_data(spark, data_dir)
    ranking = popularity.popularity_top_n(data.interactions, data.tracks)
    scores = evaluation.evaluate_shared_list(ranking, data.interactions_test, data.tracks, K100)
    cold = scores.join(plays.distinct_users(data.interactions), "user_id", "left_anti")
    return evaluation.cohort_summary(cold, ks=K100, keep_empty=False)


def track_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every catalogue row with its canonical ``track_key``."""
    return catalogue.with_track_key(read_tracks(spark, data_dir))


def track_dense_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct track key with its dense id in binary key order."""
    return catalogue.track_dense_ids(read_tracks(spark, data_dir))


def resolve_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every training play with its track key; orphans keep a NULL key."""
    tracks = read_tracks(spark, data_dir)
    log = read_interactions(spark, data_dir)
    return plays.resolve_plays(log, tracks)


def track_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved training plays per track key."""
    return plays.track_play_counts(read_interactions(spark, data_dir), read_tracks(spark, data_dir))


def popularity_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most-played track keys: rank, track_key, plays."""
    return popularity.popularity_top_n(
        read_interactions(spark, data_dir), read_tracks(spark, data_dir)
    )


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user-by-track play-count matrix of the training log."""
    return plays.interaction_matrix(
        read_interactions(spark, data_dir), read_tracks(spark, data_dir)
    )


def ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per test user, the sorted set of keys played in the held-out log."""
    return evaluation.ground_truth(
        read_interactions_test(spark, data_dir), read_tracks(spark, data_dir)
    )


def cold_start_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test users without any training row."""
    return evaluation.cold_start_users(
        read_interactions(spark, data_dir), read_interactions_test(spark, data_dir)
    )


def cold_start_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The held-out plays of cold users, unchanged."""
    return evaluation.cold_start_interactions(
        read_interactions(spark, data_dir), read_interactions_test(spark, data_dir)
    ).select("user_id", "recording_msid", "listened_at", "inserted_at")


def attach_global_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test user paired with the shared top-100 list, with hit flags."""
    data = read_listening_data(spark, data_dir)
    ranking = popularity.popularity_top_n(data.interactions, data.tracks)
    return evaluation.attach_global_recs(ranking, data.interactions_test, data.tracks)


def _users_metrics(spark: SparkSession, data_dir: str, convention: str) -> DataFrame:
    data = read_listening_data(spark, data_dir)
    ranking = popularity.popularity_top_n(data.interactions, data.tracks)
    return evaluation.evaluate_shared_list(ranking, data.interactions_test, data.tracks, convention=convention)


def user_ndcg(spark: SparkSession, data_dir: str) -> DataFrame:
    """NDCG@k of the popularity list per test user and k."""
    return _users_metrics(spark, data_dir, evaluation.SET).select("user_id", "k", "ndcg")


def user_average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """AP@k of the popularity list per test user and k."""
    return _users_metrics(spark, data_dir, evaluation.SET).select("user_id", "k", "ap")


def user_metrics_list_convention(spark: SparkSession, data_dir: str) -> DataFrame:
    """AP@k and NDCG@k per test user under the convention that counts repeated plays."""
    return _users_metrics(spark, data_dir, evaluation.LIST)


def list_convention_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean MAP@k and NDCG@k of the popularity list under the repeated-plays convention."""
    data = read_listening_data(spark, data_dir)
    ranking = popularity.popularity_top_n(data.interactions, data.tracks)
    scores = evaluation.evaluate_shared_list(
        ranking, data.interactions_test, data.tracks, convention=evaluation.LIST
    )
    return evaluation.cohort_summary(scores)


def low_activity_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test users with fewer than five raw training rows."""
    return evaluation.low_activity_cohort(
        read_interactions(spark, data_dir), read_interactions_test(spark, data_dir)
    )


def low_activity_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-100 list scored at k = 100 on test users with fewer than five training rows."""
    data = read_listening_data(spark, data_dir)
    ranking = popularity.popularity_top_n(data.interactions, data.tracks)
    scores = evaluation.evaluate_shared_list(ranking, data.interactions_test, data.tracks, K100)
    cohort = evaluation.low_activity_cohort(data.interactions, data.interactions_test)
    return evaluation.cohort_summary(scores, cohort, K100, keep_empty=False)


def popularity_damped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 keys with the highest damped score (square root of per-user plays, summed)."""
    return popularity.popularity_damped(
        read_interactions(spark, data_dir), read_tracks(spark, data_dir)
    )


def popularity_time_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 keys with the highest time-decayed play count."""
    return popularity.popularity_time_weighted(
        read_interactions(spark, data_dir), read_tracks(spark, data_dir)
    )


def damped_popularity_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The damped popularity list scored on the held-out log."""
    data = read_listening_data(spark, data_dir)
    ranking = popularity.popularity_damped(data.interactions, data.tracks)
    scores = evaluation.evaluate_shared_list(ranking, data.interactions_test, data.tracks)
    return evaluation.cohort_summary(scores)


def time_weighted_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time-decayed popularity list scored on the held-out log."""
    data = read_listening_data(spark, data_dir)
    ranking = popularity.popularity_time_weighted(data.interactions, data.tracks)
    scores = evaluation.evaluate_shared_list(ranking, data.interactions_test, data.tracks)
    return evaluation.cohort_summary(scores)


def cold_start_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys played in the held-out log and never in training."""
    data = read_listening_data(spark, data_dir)
    test_stats = plays.user_track_stats(data.interactions_test, data.tracks, keep_null_users=True)
    per_key = test_stats.groupBy("track_key").agg(
        F.sum("plays").cast("long").alias("test_plays"),
        F.count("user_id").alias("test_users"),
    )
    trained = plays.track_play_counts(data.interactions, data.tracks).select("track_key")
    return per_key.join(trained, "track_key", "left_anti")
