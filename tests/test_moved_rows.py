"""Large catalogues and logs: what plans must not move twice, and weights over long spans of time."""

from __future__ import annotations

import datetime as dt
import math
import re

import pytest

from encore.operators import joins, personal, plays, popularity, sequences
from fixtures import PLAY_SCHEMA, tracks_df


@pytest.fixture
def data(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", 0)
    days = [dt.datetime(1975, 3, 1), dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 31)]
    # made-up plays; the latest is of an unknown msid and sets no date
    rows = [(u, f"t{u % 2}", day, day) for u in range(4) for day in days] + [(1, "unknown", dt.datetime(2900, 1, 1), days[0])]
    return spark.createDataFrame(rows, PLAY_SCHEMA), tracks_df(spark, [("t0", None), ("t1", None), ("t2", None)])


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_frequent_keys_are_found_without_moving_rows(data, capsys):
    found = joins.hot_key_set(data[0], "recording_msid", 2)
    assert {r[0] for r in found.collect()} == {"t0", "t1"}
    assert "hashpartitioning" not in _plan(found, capsys)


def test_plays_are_counted_per_user_and_key_only(data, capsys):
    matrix = plays.interaction_matrix(*data)
    assert {tuple(r) for r in matrix.collect()} == {(u, f"t{u % 2}", 3) for u in range(4)}
    assert not re.search(r"hashpartitioning\(user_id#\w+, recording_msid", _plan(matrix, capsys))


def test_ranks_among_unseen_tracks_read_the_matrix_once(spark, data, capsys):
    ranking = spark.createDataFrame([(1, "t0"), (2, "t1")], "rank int, track_key string")
    held = spark.createDataFrame([(0, "t1", 1)], "user_id long, track_key string, plays long")
    matrix = plays.interaction_matrix(*data)
    ranked = personal.rank_among_unseen(held, ranking, matrix)
    assert [tuple(r) for r in ranked.collect()] == [(0, "t1", 1, 1)]
    lists = personal.rerank_unseen(ranking, matrix.localCheckpoint(), held)
    assert [tuple(r) for r in lists.collect()] == [(0, 1, "t1")]
    assert "Union" not in _plan(personal.rank_among_unseen(held, ranking, matrix.localCheckpoint()), capsys)


def test_sessions_and_next_tracks_carry_numbers(data, capsys):
    sessions = sequences.listening_sessions(*data)
    assert sessions.count() == 13
    assert "AS track_key" not in _plan(sessions, capsys)


def test_decayed_counts_read_the_log_once(data, capsys):
    scores = popularity.time_weighted_scores(*data)
    assert "recording_msid" not in _plan(scores, capsys)
    old = (dt.date(2020, 1, 31) - dt.date(1975, 3, 1)).days
    want = 2 * (1 + math.exp(-0.3) + math.exp(-0.01 * old))
    assert {r["track_key"]: r["score"] for r in scores.collect()} == pytest.approx({"t0": want, "t1": want})
    growing = popularity.time_weighted_scores(*data, time_weight=0.0)
    assert {r["score"] for r in growing.collect()} == {6.0}
