"""Resolving plays to track keys and counting them at several grains.

A play resolves when its msid equals a catalogue msid exactly (case and white
space count).  Plays with a NULL or unknown msid are *orphans*.  Every row of
a log is one play: repeats are the signal, so nothing here deduplicates rows.

Operators that count per msid aggregate the log *before* joining the catalogue.
Partial aggregation then folds the plays of a hot recording into one row per
task, and the join only sees one row per distinct msid.  Counts per user and key
join first: few plays repeat a pair, so counting pairs of user and msid would only
move the log once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.catalogue import KEY, MSID, catalogue_keys
from encore.operators.joins import lookup_join

USER = "user_id"
LISTENED = "listened_at"


def join_catalogue(facts: DataFrame, tracks: DataFrame, how: str, keys_only: bool = False) -> DataFrame:
    """Join ``facts`` to the one-row-per-msid catalogue on ``recording_msid``.

    The catalogue has at most as many msids as ``tracks`` has rows, and that
    count comes from Parquet footers, so it bounds the broadcast check for free.
    """
    keys = catalogue_keys(tracks)
    if keys_only:
        keys = keys.select(MSID)
    return lookup_join(facts, keys, MSID, how, dim_rows_bound=tracks.count())


def resolve_plays(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Every play, unchanged, plus ``track_key`` (NULL for orphans).

    The row count equals that of ``plays``: the catalogue is reduced to one row
    per msid first, and hot msids join through a broadcast.
    """
    resolved = join_catalogue(plays, tracks, "left")
    return resolved.select(*plays.columns, KEY)


def resolved_only(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """The plays whose msid is in the catalogue, plus their ``track_key``."""
    resolved = join_catalogue(plays, tracks, "inner")
    return resolved.select(*plays.columns, KEY)


def msid_counts(plays: DataFrame) -> DataFrame:
    """``recording_msid``, ``plays``: rows per non-NULL msid."""
    return (
        plays.where(F.col(MSID).isNotNull())
        .groupBy(MSID)
        .agg(F.count(F.lit(1)).alias("plays"))
    )


def track_play_counts(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """``track_key``, ``plays``: resolved plays per key, msids sharing a key merged.

    Rows with a NULL user still count; orphans are dropped.
    """
    return (
        msid_counts(plays)
        .join(catalogue_keys(tracks), MSID)
        .groupBy(KEY)
        .agg(F.sum("plays").cast("long").alias("plays"))
    )


def user_track_stats(
    plays: DataFrame,
    tracks: DataFrame,
    keep_null_users: bool = False,
    with_times: bool = False,
    keep_orphans: bool = False,
) -> DataFrame:
    """Resolved plays per (user, key): ``user_id``, ``track_key``, ``plays``
    and, with ``with_times``, ``first_play`` and ``last_play`` (listened_at).

    ``keep_null_users`` keeps a NULL-user group per key;
    ``keep_orphans`` keeps unresolved plays under a NULL key.
    """
    source = plays if keep_null_users else plays.where(F.col(USER).isNotNull())
    aggs = [F.count(F.lit(1)).alias("plays")]
    if with_times:
        aggs += [F.min(LISTENED).alias("first_play"), F.max(LISTENED).alias("last_play")]
    named = source.select(USER, MSID, *([LISTENED] if with_times else []))
    return join_catalogue(named, tracks, "left" if keep_orphans else "inner").groupBy(USER, KEY).agg(*aggs)


def interaction_matrix(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """The user-by-track matrix: ``user_id``, ``track_key``, ``plays``.

    One row per (non-NULL user, key) with a resolved play; repeats count and
    msids sharing a key are merged.
    """
    return user_track_stats(plays, tracks)


def distinct_users(plays: DataFrame) -> DataFrame:
    """``user_id``: the distinct non-NULL users of a log."""
    return plays.where(F.col(USER).isNotNull()).select(USER).distinct()


def user_row_counts(plays: DataFrame) -> DataFrame:
    """``user_id``, ``rows``: raw rows per non-NULL user (orphans and repeats count)."""
    return (
        plays.where(F.col(USER).isNotNull())
        .groupBy(USER)
        .agg(F.count(F.lit(1)).alias("rows"))
    )
