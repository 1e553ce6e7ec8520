"""Names, similar tracks and listening order on small made-up logs."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from encore.operators import sequences
from fixtures import rows_of

CATALOGUE = "recording_msid string, recording_mbid string, artist_name string, track_name string"
PLAYS = "user_id long, recording_msid string, listened_at timestamp"


def _log(spark, plays):
    start = dt.datetime(2025, 3, 1, 23, 0)
    rows = [(user, msid, start + dt.timedelta(minutes=minute)) for user, msid, minute in plays]
    return spark.createDataFrame(rows, PLAYS)


def test_sessions_run_over_midnight_and_whole_days(spark):
    tracks = spark.createDataFrame([("a", "K", "x", "y"), ("b", "K", "x", "y"), ("c", None, "x", "y")], CATALOGUE)
    every_half_hour = [(1, "a", 30 * n) for n in range(100)]
    plays = [*every_half_hour, (1, "b", 30 * 99 + 31), (2, "c", 0), (2, "a", 30), (2, "?", 30), (2, None, 61), (None, "a", 5)]
    sessions = sequences.listening_sessions(_log(spark, plays), tracks)
    found = rows_of(sessions, "user_id", "plays", "distinct_tracks")
    assert found == [(1, 1, 1), (1, 100, 1), (2, 1, 0), (2, 3, 2)]


def test_next_tracks_skip_repeats_and_unresolved_plays(spark):
    tracks = spark.createDataFrame([(m, None, "x", "y") for m in "abc"], CATALOGUE)
    plays = [(1, "a", 0), (1, "a", 0), (1, "?", 1), (1, "b", 9_000), (1, "b", 9_001), (1, "c", 9_001), (2, "a", 5), (2, "c", 6)]
    found = sequences.next_tracks(_log(spark, plays), tracks)
    assert rows_of(found, "track_key", "rank", "next_key", "transitions", "share") == [
        ("a", 1, "b", 1, 0.5), ("a", 2, "c", 1, 0.5), ("b", 1, "c", 1, 1.0)
    ]


@pytest.mark.parametrize("days", [1, 30])
def test_listening_order_does_not_depend_on_periods(spark, monkeypatch, days):
    monkeypatch.setattr(sequences, "PERIOD_DAYS", days)
    tracks = spark.createDataFrame([("a", None, "x", "y"), ("b", None, "x", "y")], CATALOGUE)
    plays = _log(spark, [(1, "ab"[n % 2], 25 * n) for n in range(3_000)] + [(1, "a", 25 * 2_999 + 31)])
    found = rows_of(sequences.listening_sessions(plays, tracks), "plays", "distinct_tracks")
    assert found == [(1, 1), (3_000, 2)]
    assert rows_of(sequences.next_tracks(plays, tracks), "track_key", "next_key", "transitions") == [("a", "b", 1_500), ("b", "a", 1_500)]
