"""Streaming jobs reach the batch result whatever the batching, and resume without loss."""

from __future__ import annotations

import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from encore.operators import evaluation, features, joins, plays, popularity
from encore.sources import read_interactions, read_interactions_test, read_tracks
from encore.streaming import jobs
from oracle import normalized


def _split_log(source: str, folder: str, parts: int, first: int = 0, last: int | None = None) -> None:
    table = pq.read_table(source)
    size = -(-table.num_rows // parts)
    for i in range(parts)[first:last]:
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"part-{i:03d}.parquet"))
        time.sleep(0.05)


@pytest.fixture(scope="module")
def split_logs(sf001):
    root = tempfile.mkdtemp(prefix="encore-stream-")
    train = os.path.join(root, "train")
    test = os.path.join(root, "test")
    os.makedirs(train)
    os.makedirs(test)
    _split_log(os.path.join(sf001, "interactions.parquet"), train, 4)
    _split_log(os.path.join(sf001, "interactions_test.parquet"), test, 3)
    return train, test


def _state(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"encore-{prefix}-")


def _same(a, b) -> None:
    assert normalized(a.collect()) == normalized(b.select(*a.columns).collect())


def test_play_counts_match_batch(spark, sf001, split_logs):
    stream = jobs.play_stream(spark, split_logs[0], max_files_per_trigger=1)
    tracks = read_tracks(spark, sf001)
    got = jobs.track_play_counts(stream, tracks, _state("counts"))
    _same(got, plays.track_play_counts(read_interactions(spark, sf001), tracks))


def test_matrix_and_top_list_match_batch(spark, sf001, split_logs):
    tracks = read_tracks(spark, sf001)
    log = read_interactions(spark, sf001)
    matrix = jobs.interaction_matrix(
        jobs.play_stream(spark, split_logs[0], max_files_per_trigger=1), tracks, _state("matrix")
    )
    _same(matrix, plays.interaction_matrix(log, tracks))
    top = jobs.popularity_top_n(
        jobs.play_stream(spark, split_logs[0], max_files_per_trigger=1), tracks, _state("top")
    )
    _same(top, popularity.popularity_top_n(log, tracks))


def test_hot_msids_with_a_catalogue_too_large_to_broadcast(spark, sf001, split_logs, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    tracks = read_tracks(spark, sf001)
    stream = jobs.play_stream(spark, split_logs[0], max_files_per_trigger=2)
    found = jobs.track_play_counts(stream, tracks, _state("hot"))
    _same(found, plays.track_play_counts(read_interactions(spark, sf001), tracks))


def test_a_changed_catalogue_needs_no_recount(spark, sf001, split_logs):
    log, state = read_interactions(spark, sf001), _state("catalogue")
    for tracks in (read_tracks(spark, sf001), read_tracks(spark, sf001).where("recording_msid > '8'")):
        found = jobs.user_features(jobs.play_stream(spark, split_logs[0]), tracks, state)
        _same(found, features.user_features(log, tracks))
    assert os.listdir(f"{state}/checkpoint/commits") and "1" not in os.listdir(f"{state}/checkpoint/commits")


def test_daily_counts_keep_late_rows(spark, sf001, split_logs):
    tracks = read_tracks(spark, sf001)
    got = jobs.daily_track_plays(
        jobs.play_stream(spark, split_logs[0], max_files_per_trigger=2), tracks, _state("daily")
    )
    total = got.groupBy().sum("plays").collect()[0][0]
    assert total == plays.track_play_counts(read_interactions(spark, sf001), tracks).groupBy().sum("plays").collect()[0][0]


def test_profiles_and_truth_match_batch(spark, sf001, split_logs):
    tracks = read_tracks(spark, sf001)
    got = jobs.user_features(
        jobs.play_stream(spark, split_logs[0], max_files_per_trigger=1), tracks, _state("features")
    )
    _same(got, features.user_features(read_interactions(spark, sf001), tracks))
    truth = jobs.ground_truth(
        jobs.play_stream(spark, split_logs[1], max_files_per_trigger=1), tracks, _state("truth")
    )
    _same(truth, evaluation.ground_truth(read_interactions_test(spark, sf001), tracks))


def test_quarantine_splits_every_row_once(spark, sf001, split_logs):
    tracks = read_tracks(spark, sf001)
    state = _state("quarantine")
    good = jobs.resolve_quarantine(
        jobs.play_stream(spark, split_logs[0], max_files_per_trigger=1), tracks, state
    )
    bad = jobs.quarantine(spark, state)
    log = read_interactions(spark, sf001)
    assert good.count() + bad.count() == log.count()
    reasons = {r["reason"] for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"null_user_id", "null_recording_msid", "orphan"}
    assert good.where("user_id IS NULL OR track_key IS NULL").count() == 0


def test_resume_after_stop_counts_each_row_once(spark, sf001):
    root = tempfile.mkdtemp(prefix="encore-resume-")
    source = os.path.join(sf001, "interactions.parquet")
    tracks = read_tracks(spark, sf001)
    state = _state("resume")
    _split_log(source, root, 4, 0, 2)
    jobs.track_play_counts(jobs.play_stream(spark, root, max_files_per_trigger=1), tracks, state)
    _split_log(source, root, 4, 2, 4)
    again = jobs.track_play_counts(jobs.play_stream(spark, root, max_files_per_trigger=1), tracks, state)
    _same(again, plays.track_play_counts(read_interactions(spark, sf001), tracks))
    rerun = jobs.track_play_counts(jobs.play_stream(spark, root), tracks, state)
    _same(rerun, plays.track_play_counts(read_interactions(spark, sf001), tracks))


def test_snapshots_carry_the_state_over_new_and_replayed_batches(spark, sf001, monkeypatch):
    from encore.streaming import state as running

    monkeypatch.setattr(running, "SNAPSHOT_BATCHES", 2)
    root = tempfile.mkdtemp(prefix="encore-snapshot-")
    source = os.path.join(sf001, "interactions.parquet")
    tracks = read_tracks(spark, sf001)
    want = plays.track_play_counts(read_interactions(spark, sf001), tracks)
    state = _state("snapshot")
    _split_log(source, root, 5, 0, 2)
    jobs.track_play_counts(jobs.play_stream(spark, root, max_files_per_trigger=1), tracks, state)
    _split_log(source, root, 5, 2, 5)
    _same(jobs.track_play_counts(jobs.play_stream(spark, root, max_files_per_trigger=1), tracks, state), want)
    assert {"1", "4", "finished"} <= set(os.listdir(f"{state}/snapshots"))
    for name in ("4", ".4.crc"):
        os.remove(f"{state}/checkpoint/commits/{name}")
    _same(jobs.track_play_counts(jobs.play_stream(spark, root), tracks, state), want)


def test_registered_job_resumes_from_its_state(spark, sf001):
    from encore.plans import stream_jobs

    first = stream_jobs.streaming_track_play_counts(spark, sf001)
    expected = normalized(first.collect())
    again = stream_jobs.streaming_track_play_counts(spark, sf001)
    assert normalized(again.collect()) == expected
    assert expected == normalized(
        plays.track_play_counts(read_interactions(spark, sf001), read_tracks(spark, sf001)).collect()
    )


def test_registered_jobs_follow_their_inputs(spark, sf0001, tmp_path):
    """A log as one file, as a folder, with more files, replaced, and under a changed catalogue."""
    from encore.plans import popularity_jobs, stream_jobs

    def check():
        for streamed, batch in (
            (stream_jobs.streaming_track_play_counts, popularity_jobs.track_play_counts),
            (stream_jobs.streaming_ground_truth, popularity_jobs.ground_truth),
        ):
            want = batch(spark, str(tmp_path))
            got = streamed(spark, str(tmp_path)).select(*want.columns)
            assert want.count() and normalized(got.collect()) == normalized(want.collect())

    log, more = read_interactions(spark, sf0001).randomSplit([0.6, 0.4], seed=1)
    tracks = read_tracks(spark, sf0001)
    single = pq.read_table(f"{sf0001}/interactions_test.parquet")
    pq.write_table(single, tmp_path / "interactions_test.parquet", coerce_timestamps="us")
    tracks.write.parquet(str(tmp_path / "tracks.parquet"))
    log.repartition(2).write.parquet(str(tmp_path / "interactions.parquet"))
    check()
    more.write.mode("append").parquet(str(tmp_path / "interactions.parquet"))
    check()
    more.write.mode("overwrite").parquet(str(tmp_path / "interactions.parquet"))
    check()
    pq.write_table(single.slice(0, single.num_rows // 2), tmp_path / "interactions_test.parquet", coerce_timestamps="us")
    check()
    tracks.where("recording_msid > '8'").write.mode("overwrite").parquet(str(tmp_path / "tracks.parquet"))
    check()


def test_registered_jobs_need_all_log_columns(spark, sf0001, tmp_path):
    from encore.plans import stream_jobs
    from encore.sources.parquet import MissingColumnsError

    read_tracks(spark, sf0001).write.parquet(str(tmp_path / "tracks.parquet"))
    read_interactions(spark, sf0001).drop("listened_at").write.parquet(str(tmp_path / "interactions.parquet"))
    with pytest.raises(MissingColumnsError):
        stream_jobs.streaming_track_play_counts(spark, str(tmp_path))
