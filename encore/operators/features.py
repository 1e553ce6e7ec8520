"""Listening profiles of users and tracks.

Both profiles start from the (user, key) statistics of resolved plays, whose
log-side aggregation is partial, so a heavy listener or a hit recording is
folded map-side before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.catalogue import KEY
from encore.operators.plays import USER, user_track_stats


def profile_users(stats: DataFrame) -> DataFrame:
    """(user, key) statistics -> ``user_id``, ``plays``, ``distinct_tracks``, ``first_play``, ``last_play``."""
    return (
        stats.where(F.col(USER).isNotNull())
        .groupBy(USER)
        .agg(
            F.sum("plays").cast("long").alias("plays"),
            F.count(F.lit(1)).alias("distinct_tracks"),
            F.min("first_play").alias("first_play"),
            F.max("last_play").alias("last_play"),
        )
    )


def profile_tracks(stats: DataFrame) -> DataFrame:
    """(user, key) statistics -> ``track_key``, ``plays``, ``listeners``, ``first_play``, ``last_play``.

    The NULL-user group counts towards plays and times but not listeners.
    """
    return stats.groupBy(KEY).agg(
        F.sum("plays").cast("long").alias("plays"),
        F.count(USER).alias("listeners"),
        F.min("first_play").alias("first_play"),
        F.max("last_play").alias("last_play"),
    )


def user_features(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Profile of every non-NULL user with a resolved play."""
    return profile_users(user_track_stats(plays, tracks, with_times=True))


def track_features(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Profile of every key with a resolved play (NULL-user plays included)."""
    stats = user_track_stats(plays, tracks, keep_null_users=True, with_times=True)
    return profile_tracks(stats)
