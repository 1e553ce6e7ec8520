"""Input checks and stored tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.errors import AnalysisException

from encore.plans import catalogue_jobs, popularity_jobs
from encore.sources import MissingColumnsError, read_current, read_listening_data, read_tracks, store_version
from fixtures import TRACKS, plays_df, tracks_df
from oracle import normalized


def test_missing_required_column_fails(spark):
    folder = tempfile.mkdtemp(prefix="encore-inputs-")
    tracks_df(spark, TRACKS).drop("recording_mbid").write.parquet(os.path.join(folder, "tracks.parquet"))
    plays_df(spark, {1: ["m1"]}).write.parquet(os.path.join(folder, "interactions.parquet"))
    plays_df(spark, {1: ["m1"]}).write.parquet(os.path.join(folder, "interactions_test.parquet"))
    with pytest.raises(MissingColumnsError):
        read_tracks(spark, folder)
    with pytest.raises(MissingColumnsError):
        catalogue_jobs.input_inventory(spark, folder)


def test_extra_columns_are_kept(spark):
    folder = tempfile.mkdtemp(prefix="encore-inputs-")
    tracks_df(spark, TRACKS).write.parquet(os.path.join(folder, "tracks.parquet"))
    plays_df(spark, {1: ["m1"]}).write.parquet(os.path.join(folder, "interactions.parquet"))
    held = plays_df(spark, {2: ["m2"]})
    held.withColumn("device", held["user_id"] * 0).write.parquet(
        os.path.join(folder, "interactions_test.parquet")
    )
    data = read_listening_data(spark, folder)
    assert "device" in data.interactions_test.columns
    inventory = {r["table_name"]: (r["n_rows"], r["n_columns"]) for r in catalogue_jobs.input_inventory(spark, folder).collect()}
    assert inventory == {"tracks": (5, 4), "interactions": (1, 4), "interactions_test": (1, 5)}


def test_stored_versions_stay_readable(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(AnalysisException):
        read_current(spark, path)
    first = store_version(spark.range(5), path)
    second = store_version(spark.range(2), path)
    assert (first.count(), second.count(), read_current(spark, path).count()) == (5, 2, 2)


@pytest.mark.parametrize("job", [catalogue_jobs.track_mapping, popularity_jobs.popularity_predict])
def test_results_outlive_a_second_run(spark, sf0001, job):
    first = job(spark, sf0001)
    second = job(spark, sf0001)
    assert normalized(first.collect()) == normalized(second.collect())
