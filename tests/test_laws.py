"""Laws that tie jobs to each other, layout invariance and plan shape."""

from __future__ import annotations

import contextlib
import io

import pytest

from encore.plans import catalogue_jobs, model_jobs, popularity_jobs, stream_jobs
from oracle import normalized


def _rows(df):
    return normalized(df.collect())


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def comparison(spark, sf0001):
    return model_jobs.model_comparison(spark, sf0001).collect()


def test_comparison_popularity_rows_equal_their_jobs(spark, sf0001, comparison):
    pop_all = [
        (r["k"], r["n_users"], r["map"], r["ndcg"])
        for r in comparison
        if r["model"] == "popularity" and r["cohort"] == "all"
    ]
    assert normalized(pop_all) == _rows(popularity_jobs.popularity_evaluation(spark, sf0001))
    pop_cold = [
        (r["k"], r["n_users"], r["map"], r["ndcg"])
        for r in comparison
        if r["model"] == "popularity" and r["cohort"] == "cold"
    ]
    assert normalized(pop_cold) == _rows(popularity_jobs.popularity_cold_start_evaluation(spark, sf0001))


def test_comparison_als_cold_rows_are_zero(comparison):
    cold = [r for r in comparison if r["model"] == "als" and r["cohort"] == "cold"]
    assert cold and all(r["map"] == 0.0 and r["ndcg"] == 0.0 for r in cold)
    for r in comparison:
        assert 0.0 <= r["map"] <= 1.0 and 0.0 <= r["ndcg"] <= 1.0


def test_hybrid_cold_row_equals_popularity_cold_start(spark, sf0001):
    hybrid = model_jobs.hybrid_evaluation(spark, sf0001).where("cohort = 'cold'").drop("cohort")
    assert _rows(hybrid) == _rows(popularity_jobs.popularity_cold_start_evaluation(spark, sf0001))


def test_low_activity_threshold_one_gives_cold_users(spark, sf0001):
    from encore.operators import evaluation
    from encore.sources import read_interactions, read_interactions_test

    train = read_interactions(spark, sf0001)
    test = read_interactions_test(spark, sf0001)
    low = evaluation.low_activity_cohort(train, test, min_interactions=1).select("user_id")
    assert _rows(low) == _rows(evaluation.cold_start_users(train, test))


def test_results_do_not_depend_on_partition_count(spark, sf0001):
    jobs = (
        popularity_jobs.popularity_evaluation,
        catalogue_jobs.track_mapping,
        catalogue_jobs.holdout_split,
        model_jobs.rerank_unseen,
    )
    before = [_rows(job(spark, sf0001)) for job in jobs]
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = [_rows(job(spark, sf0001)) for job in jobs]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert before == after


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


@pytest.mark.parametrize(
    "job",
    [
        popularity_jobs.popularity_evaluation,
        popularity_jobs.attach_global_recs,
        model_jobs.personal_top_evaluation,
        model_jobs.kfold_evaluate,
        catalogue_jobs.validate_inputs,
        catalogue_jobs.user_features,
    ],
)
def test_plans_stay_in_the_jvm_and_prune_columns(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "artist_name" not in plan or job is catalogue_jobs.validate_inputs


def test_per_user_top_n_limits_before_the_shuffle(spark, sf0001):
    plan = _plan(model_jobs.personal_top_tracks(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_input_checks_read_each_log_once(spark, sf0001):
    plan = _plan(catalogue_jobs.validate_inputs(spark, sf0001))
    assert plan.count("/interactions.parquet]") == 1
    assert plan.count("/interactions_test.parquet]") == 1


def test_play_dates_are_utc_whatever_the_session_time_zone(spark, sf001):
    from encore.plans.reference_sql import reference_sql
    from oracle import assert_same

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        for name in ("popularity_time_weighted", "streaming_daily_track_plays"):
            job = getattr(popularity_jobs, name, None) or getattr(stream_jobs, name)
            assert_same(job(spark, sf001), reference_sql()[name], sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


@pytest.mark.parametrize(
    ("job", "logs"),
    [
        (popularity_jobs.popularity_evaluation, {"interactions": 1, "interactions_test": 1}),
        (model_jobs.personal_top_evaluation, {"interactions": 1, "interactions_test": 1}),
        (model_jobs.kfold_evaluate, {"interactions": 0}),
        (model_jobs.holdout_popularity_evaluation, {"interactions": 0}),
    ],
)
def test_evaluations_read_each_log_once(spark, sf0001, job, logs):
    """Jobs that store a reduced log first don't read the log again in their final plan."""
    spark.conf.set("spark.sql.maxMetadataValueLength", "10000")
    plan = _plan(job(spark, sf0001))
    assert {log: plan.count(f"/{log}.parquet]") for log in logs} == logs
