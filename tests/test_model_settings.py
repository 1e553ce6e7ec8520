"""Settings of the model jobs, activity bands and the stored popularity list."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException

from encore.operators import evaluation
from encore.plans import model_jobs, popularity_jobs
from encore.sources import read_listening_data


def test_one_model_alone_with_its_own_ks(spark, sf0001):
    rows = model_jobs.model_comparison(spark, sf0001, models=["als"], ks=(3, 7), n=7, rank=4, max_iter=2).collect()
    assert {r["model"] for r in rows} == {"als"}
    assert {r["k"] for r in rows if r["cohort"] == "all"} == {3, 7}


def test_unknown_models_are_refused(spark, sf0001):
    with pytest.raises(ValueError):
        model_jobs.model_comparison(spark, sf0001, models=["other"])


def test_bands_average_to_the_overall_means(spark, sf0001):
    small = {"rank": 4, "max_iter": 2}
    bands = model_jobs.model_comparison_by_activity(spark, sf0001, **small).collect()
    overall = {
        (r["model"], r["k"]): r
        for r in model_jobs.model_comparison(spark, sf0001, **small).collect()
        if r["cohort"] == "all"
    }
    for k in evaluation.KS:
        rows = [r for r in bands if r["k"] == k]
        for model in ("popularity", "als"):
            whole = overall[model, k]
            assert sum(r["n_users"] for r in rows) == whole["n_users"]
            for metric in ("map", "ndcg"):
                total = sum(r[f"{model}_{metric}"] * r["n_users"] for r in rows)
                assert total / whole["n_users"] == pytest.approx(whole[metric])
    assert all(r["als_map"] == 0 for r in bands if r["band"] == "cold")


def test_stored_list_is_served_at_any_length(spark, sf0001, tmp_path):
    data = read_listening_data(spark, sf0001)
    path = str(tmp_path / "list")
    with pytest.raises(AnalysisException):
        popularity_jobs.serve_popularity(spark, path)
    popularity_jobs.fit_popularity(data.tracks, data.interactions, path)
    assert sorted(r["rank"] for r in popularity_jobs.serve_popularity(spark, path, 3).collect()) == [1, 2, 3]
    assert popularity_jobs.serve_popularity(spark, path, 10_000).count() == 100
