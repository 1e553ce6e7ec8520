"""Jobs over a dataset folder: per-user baselines, matrix factorisation, blends
and model comparison.

Each model is fitted once per job and scored for every cohort from the same
per-user scores.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators import als, evaluation, hybrid, indexing, personal, plays, popularity
from encore.operators.fold_in import fold_in_users
from encore.operators.split import fold_of, stored_holdout
from encore.session import materialize
from encore.sources import read_interactions, read_listening_data, read_tracks

K100 = (100,)


def _matrix(data) -> DataFrame:
    return plays.interaction_matrix(data.interactions, data.tracks)


def index_users_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense indices of the matrix's users and tracks, most connected first."""
    matrix = plays.interaction_matrix(read_interactions(spark, data_dir), read_tracks(spark, data_dir))
    return indexing.index_table(indexing.build_dictionaries(matrix))


def personal_top_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each training user's 100 most-played tracks."""
    matrix = plays.interaction_matrix(read_interactions(spark, data_dir), read_tracks(spark, data_dir))
    return personal.personal_top_tracks(matrix)


def attach_user_recs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each test user's own most-played list with hit flags; users without a list get one NULL row."""
    data = read_listening_data(spark, data_dir)
    recs = personal.personal_top_tracks(_matrix(data))
    return evaluation.attach_user_recs(recs, data.interactions_test, data.tracks)


def personal_top_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAP@k and NDCG@k of each user's own most-played tracks on the held-out log."""
    data = read_listening_data(spark, data_dir)
    recs = personal.personal_top_tracks(_matrix(data))
    scores = evaluation.evaluate_user_lists(recs, data.interactions_test, data.tracks)
    return evaluation.cohort_summary(scores)


def rerank_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each test user, the most popular tracks they did not play in training."""
    data = read_listening_data(spark, data_dir)
    ranking = popularity.full_ranking(data.interactions, data.tracks)
    return personal.rerank_unseen(ranking, _matrix(data), evaluation.test_users(data.interactions_test))


def rerank_unseen_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAP@k and NDCG@k of popularity lists without already-played tracks."""
    data = read_listening_data(spark, data_dir)
    ranking = popularity.full_ranking(data.interactions, data.tracks)
    pairs = evaluation.held_out_pairs(data.interactions_test, data.tracks)
    ranked = personal.rank_among_unseen(pairs, ranking, _matrix(data))
    return evaluation.cohort_summary(evaluation.per_user_scores(ranked))


def _fit(data, **params) -> als.ImplicitModel:
    return als.fit_implicit(_matrix(data), **params)


def als_known_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users the implicit model holds factors for: those with a resolved training play.

    The matrix alone tells them, so nothing is fitted.
    """
    return _matrix(read_listening_data(spark, data_dir)).select("user_id").distinct()


def als_recommend_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 best tracks for every training user under the implicit model."""
    return als.recommend_all(_fit(read_listening_data(spark, data_dir)))


def als_recommend_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implicit-model lists for the distinct users of the held-out log."""
    data = read_listening_data(spark, data_dir)
    fitted = _fit(data)
    return als.recommend_subset(fitted, evaluation.test_users(data.interactions_test))


def als_recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Implicit-model lists restricted to tracks each user never played."""
    indexed = als.index_ratings(_matrix(read_listening_data(spark, data_dir)))
    return als.recommend_unseen(als.fit_implicit(indexed), indexed)


def als_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists for users who came after the model was fitted, from their first plays and without a refit.

    The new users are those of the held-out log whom the model has no factors for.
    """
    data = read_listening_data(spark, data_dir)
    indexed = als.index_ratings(_matrix(data))
    arrived = plays.interaction_matrix(data.interactions_test, data.tracks)
    arrived = arrived.join(indexed.dictionaries.users.select("user_id"), "user_id", "left_anti")
    return als.recommend_all(fold_in_users(als.fit_implicit(indexed), arrived))


def als_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAP@k and NDCG@k of 100-track implicit ALS lists on the held-out log."""
    data = read_listening_data(spark, data_dir)
    scores = _model_scores(data, ("als",), evaluation.KS, popularity.DEFAULT_N, {})
    return evaluation.cohort_summary(scores["als"])


def _cohorts(scores: DataFrame, data, ks: Sequence[int]) -> DataFrame:
    return evaluation.all_and_cold_summary(scores, plays.distinct_users(data.interactions), ks)


def _model_scores(data, models: Sequence[str], ks: Sequence[int], n: int, als_params: dict) -> dict[str, DataFrame]:
    unknown = set(models) - {"popularity", "als"}
    if unknown or not models:
        raise ValueError(f"models must be some of popularity and als, not {list(models)}")
    # all models are scored on the same pairs, so the held-out log is read once
    pairs = materialize(evaluation.held_out_pairs(data.interactions_test, data.tracks))

    def ranked(model: str) -> DataFrame:
        if model == "popularity":
            top = popularity.popularity_top_n(data.interactions, data.tracks, n)
            return evaluation.rank_in_shared_list(pairs, materialize(top))
        recs = als.recommend_subset(_fit(data, **als_params), evaluation.test_users(pairs), n)
        return evaluation.rank_in_user_lists(pairs, recs)

    return {model: evaluation.per_user_scores(ranked(model), ks) for model in models}


def model_comparison(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = ("popularity", "als"),
    ks: Sequence[int] = evaluation.KS,
    n: int = popularity.DEFAULT_N,
    **als_params,
) -> DataFrame:
    """Popularity and implicit ALS, each fitted once, for all test users and cold users.

    ``models`` names those to run, ``n`` is the length of their lists, and
    ``als_params`` go to ``als.fit_implicit`` (``rank``, ``alpha``, ...).
    """
    data = read_listening_data(spark, data_dir)
    parts = [
        _cohorts(scores, data, ks).select(F.lit(model).alias("model"), "*")
        for model, scores in _model_scores(data, models, ks, n, als_params).items()
    ]
    return reduce(DataFrame.unionByName, parts)


def model_comparison_by_activity(
    spark: SparkSession,
    data_dir: str,
    ks: Sequence[int] = evaluation.KS,
    n: int = popularity.DEFAULT_N,
    **als_params,
) -> DataFrame:
    """Both models scored per band of training activity, to show from how many plays on
    factorisation beats popularity."""
    data = read_listening_data(spark, data_dir)
    scores = _model_scores(data, ("popularity", "als"), ks, n, als_params)
    # each model's means read the bands anew
    bands = materialize(evaluation.activity_bands(data.interactions, data.interactions_test))
    return evaluation.banded_means(scores, bands, ks)


def _hybrid(data, users: DataFrame) -> DataFrame:
    # the blend reads the list several times
    ranking = materialize(popularity.popularity_top_n(data.interactions, data.tracks))
    own = als.recommend_subset(_fit(data), users)
    return hybrid.hybrid_recommend(ranking, "plays", own, users)


def hybrid_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blended popularity and implicit-ALS lists for every test user."""
    data = read_listening_data(spark, data_dir)
    return _hybrid(data, evaluation.test_users(data.interactions_test))


def hybrid_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The blended lists scored for all test users and for cold users."""
    data = read_listening_data(spark, data_dir)
    pairs = materialize(evaluation.held_out_pairs(data.interactions_test, data.tracks))
    ranked = evaluation.rank_in_user_lists(pairs, _hybrid(data, evaluation.test_users(pairs)))
    return _cohorts(evaluation.per_user_scores(ranked), data, evaluation.KS)


def holdout_popularity_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity fitted on each user's earlier plays, scored on their last fifth."""
    trained, held = stored_holdout(read_interactions(spark, data_dir), read_tracks(spark, data_dir))
    counts = trained.groupBy("track_key").agg(F.sum("plays").cast("long").alias("plays"))
    ranking = popularity.top_n(counts, "plays")
    return evaluation.cohort_summary(evaluation.per_user_scores(evaluation.rank_in_shared_list(held, ranking)))


def kfold_evaluate(spark: SparkSession, data_dir: str, n_folds: int = 5) -> DataFrame:
    """Five-fold cross-validation of the popularity list over (user, key) pairs.

    For fold f the list is fitted on the plays of all other folds, and each
    user with pairs in f is scored against their keys in f.  Per-fold means
    are summarised by their mean and sample deviation per k.  The matrix is stored,
    so the log is read once.
    """
    matrix = materialize(
        plays.interaction_matrix(read_interactions(spark, data_dir), read_tracks(spark, data_dir))
    )
    folded = matrix.withColumn("fold", fold_of(n_folds=n_folds))
    per_key_fold = folded.groupBy("track_key", "fold").agg(F.sum("plays").alias("_in"))
    totals = per_key_fold.groupBy("track_key").agg(F.sum("_in").alias("_total"))
    grid = totals.select(
        "track_key", "_total", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))).alias("fold")
    )
    outside = (
        grid.join(per_key_fold, ["track_key", "fold"], "left")
        .select("fold", "track_key", (F.col("_total") - F.coalesce("_in", F.lit(0))).alias("plays"))
        .where(F.col("plays") > 0)
    )
    order = Window.partitionBy("fold").orderBy(F.desc("plays"), F.asc("track_key"))
    lists = (
        outside.select("*", F.row_number().over(order).alias("rank"))
        .where(F.col("rank") <= popularity.DEFAULT_N)
        .select("fold", "rank", "track_key")
    )
    ranked = evaluation.rank_in_shared_list(folded, lists, by=("fold",))
    scores = evaluation.per_user_scores(ranked, by=("user_id", "fold"))
    per_fold = scores.groupBy("fold", "k").agg(F.avg("ap").alias("map"), F.avg("ndcg").alias("ndcg"))
    return per_fold.groupBy("k").agg(
        F.avg("map").alias("map_mean"),
        F.stddev_samp("map").alias("map_stddev"),
        F.avg("ndcg").alias("ndcg_mean"),
        F.stddev_samp("ndcg").alias("ndcg_stddev"),
    ).select(F.col("k").cast("int").alias("k"), "map_mean", "map_stddev", "ndcg_mean", "ndcg_stddev")
