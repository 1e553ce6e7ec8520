"""Jobs of several models read the play log once for steps that these share."""

from __future__ import annotations

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from encore.operators import evaluation, plays, popularity
from encore.plans import model_jobs
from encore.session import materialize
from fixtures import PLAY_SCHEMA, tracks_df

DAY = dt.datetime(2020, 1, 1)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    """Made-up plays of nine users and six tracks."""
    logs = {"interactions": 4, "interactions_test": 3}
    for name, step in logs.items():
        rows = [(u, f"t{t}", DAY, DAY) for u in range(9) for t in range(u % step, 6, 1 + u % 3)]
        spark.createDataFrame(rows, PLAY_SCHEMA).write.parquet(f"{tmp_path}/{name}.parquet")
    tracks_df(spark, [(f"t{t}", None) for t in range(6)]).write.parquet(f"{tmp_path}/tracks.parquet")
    return str(tmp_path)


def _shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    names = (files.apply(i).getName() for i in range(files.size()))
    return {name for name in names if name.startswith("shuffle_")}


def test_stored_steps_leave_no_shuffle_files(spark):
    before = _shuffle_files(spark)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    stored = materialize(counts)
    until = time.time() + 20
    while _shuffle_files(spark) - before and time.time() < until:
        time.sleep(0.1)
    assert not _shuffle_files(spark) - before
    assert sorted(stored.collect()) == sorted(counts.collect())


def test_compared_models_are_scored_on_the_same_pairs(folder, spark, monkeypatch):
    made = []
    count = evaluation.held_out_pairs
    monkeypatch.setattr(evaluation, "held_out_pairs", lambda *logs: made.append(logs) or count(*logs))
    found = model_jobs.model_comparison(spark, folder, ks=(2,), rank=2, max_iter=1).collect()
    assert {(r["model"], r["cohort"], r["n_users"]) for r in found} == {("popularity", "all", 9), ("als", "all", 9)}
    assert len(made) == 1


def test_bands_of_activity_are_stored(folder, spark, monkeypatch):
    seen = []
    means = evaluation.banded_means
    monkeypatch.setattr(evaluation, "banded_means", lambda scores, bands, ks: seen.append(bands) or means(scores, bands, ks))
    found = model_jobs.model_comparison_by_activity(spark, folder, ks=(2,), rank=2, max_iter=1).collect()
    assert sum(r["n_users"] for r in found) == 9
    assert len(seen) == 1 and seen[0].count() == 9 and not seen[0].inputFiles()
