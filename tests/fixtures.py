"""Small hand-made inputs with every awkward case the models must handle.

Catalogue (msid, mbid): m1 and m2 share mbid A, m3 has no mbid, m4 is B and m5
is C.  Training plays: user 1 plays m1 m1 m2 m4, user 2 plays m2 m3 m3 m9,
user 3 plays m4 m9 m9; m9 is not in the catalogue.  Held-out plays: user 1
plays m1 m3, user 2 plays m4 m4, user 4 (cold) plays m3 m5 and user 5 (cold)
only the orphan m9.
"""

from __future__ import annotations

import datetime as dt

TRACK_SCHEMA = "recording_msid string, recording_mbid string, artist_name string, track_name string"
PLAY_SCHEMA = "user_id bigint, recording_msid string, listened_at timestamp, inserted_at timestamp"

TRACKS = [("m1", "A"), ("m2", "A"), ("m3", None), ("m4", "B"), ("m5", "C")]
TRAIN = {1: ["m1", "m1", "m2", "m4"], 2: ["m2", "m3", "m3", "m9"], 3: ["m4", "m9", "m9"]}
TEST = {1: ["m1", "m3"], 2: ["m4", "m4"], 4: ["m3", "m5"], 5: ["m9"]}

BASE = dt.datetime(2025, 1, 1, 12, 0, 0)


def tracks_df(spark, rows=TRACKS):
    return spark.createDataFrame(
        [(msid, mbid, f"artist {msid}", f"title {msid}") for msid, mbid in rows], TRACK_SCHEMA
    )


def plays_df(spark, by_user, start=BASE):
    rows = []
    step = 0
    for user, msids in by_user.items():
        for msid in msids:
            when = start + dt.timedelta(hours=step)
            rows.append((user, msid, when, when + dt.timedelta(seconds=5)))
            step += 1
    return spark.createDataFrame(rows, PLAY_SCHEMA)


def rows_of(df, *columns):
    return sorted(tuple(r[c] for c in columns) for r in df.collect())
