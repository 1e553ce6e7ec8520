"""Plays in the order of listening: sessions and what is played next.

A window over all plays of a user would put a heavy listener's whole history into one
task.  Plays are therefore ordered within periods of each user, and periods are chained by
one row each: the play that a period needs from its neighbour.  Plays carry a track's number
instead of its key, and are dealt out by user and period once for all steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from encore.functions.columns import utc_day_number
from encore.operators.catalogue import KEY, MSID, track_mapping
from encore.operators.joins import lookup_join
from encore.operators.plays import LISTENED, USER
from encore.session import materialize

SESSION_GAP = "30 minutes"
DEFAULT_N = 100
#: Most users play a few tracks a day, so that shorter periods would have nearly as many rows as the log.
PERIOD_DAYS = 30
_PERIOD = "_period"
_ID = "track_id"


def _within_period(*order: str) -> WindowSpec:
    return Window.partitionBy(USER, _PERIOD).orderBy(*order)


def _periods() -> WindowSpec:
    return Window.partitionBy(USER).orderBy(_PERIOD)


def _with_periods(plays: DataFrame, mapping: DataFrame, how: str) -> DataFrame:
    known = plays.where(F.col(USER).isNotNull() & F.col(LISTENED).isNotNull()).select(USER, LISTENED, MSID)
    numbered = lookup_join(known, mapping.select(MSID, _ID), MSID, how)
    period = F.floor(utc_day_number(LISTENED) / PERIOD_DAYS).alias(_PERIOD)
    return numbered.select(USER, period, F.col(LISTENED).alias("_at"), _ID).repartition(USER, _PERIOD)


def listening_sessions(plays: DataFrame, tracks: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """``user_id``, ``session_start``, ``session_end``, ``plays``, ``distinct_tracks``, one row per session.

    A play more than ``gap`` after the user's play before it starts a session, any other
    continues one.  Unresolved plays count as listening but not as tracks; plays
    without a user or a time are left out.
    """
    rows = _with_periods(plays, materialize(track_mapping(tracks)), "left")
    last_of_period = rows.groupBy(USER, _PERIOD).agg(F.max("_at").alias("_last"))
    before = last_of_period.select(USER, _PERIOD, F.lag("_last").over(_periods()).alias("_before"))
    previous = F.coalesce(F.lag("_at").over(_within_period("_at")), F.col("_before"))
    starts = previous.isNull() | (F.col("_at") > previous + F.expr(f"interval {gap}"))
    marked = rows.join(before, [USER, _PERIOD]).withColumn("_start", F.when(starts, F.col("_at")))

    # a period's first plays can continue a session that started in an earlier one
    earlier = _periods().rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        marked.groupBy(USER, _PERIOD)
        .agg(F.max("_start").alias("_start"))
        .select(USER, _PERIOD, F.max("_start").over(earlier).alias("_carried"))
    )
    own = F.max("_start").over(_within_period("_at"))
    return (
        marked.select(USER, _PERIOD, "_at", _ID, own.alias("_start"))
        .join(carried, [USER, _PERIOD])
        .groupBy(USER, F.coalesce("_start", "_carried").alias("session_start"))
        .agg(
            F.max("_at").alias("session_end"), F.count("*").alias("plays"), F.countDistinct(_ID).alias("distinct_tracks")
        )
    )


def next_tracks(plays: DataFrame, tracks: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """``track_key``, ``rank``, ``next_key``, ``transitions``, ``share``: what follows each track most.

    A transition leads from a resolved play to the same user's next one, whenever that is,
    if the keys differ; plays at the same time are ordered by key.  ``share`` is among all
    transitions from the track, unlisted ones included.
    """
    mapping = materialize(track_mapping(tracks))
    rows = _with_periods(plays, mapping, "inner")
    first_of_period = rows.groupBy(USER, _PERIOD).agg(F.min(F.struct("_at", _ID))[_ID].alias("_first"))
    after = first_of_period.select(USER, _PERIOD, F.lead("_first").over(_periods()).alias("_after"))
    followed = F.coalesce(F.lead(_ID).over(_within_period("_at", _ID)), F.col("_after"))
    counts = materialize(
        rows.join(after, [USER, _PERIOD])
        .select(_ID, followed.alias("_next"))
        .where(F.col("_next") != F.col(_ID))
        .groupBy(_ID, "_next")
        .agg(F.count("*").alias("transitions"))
    )
    # numbers follow the order of keys
    order = Window.partitionBy(_ID).orderBy(F.desc("transitions"), "_next")
    listed = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    listed = listed.join(counts.groupBy(_ID).agg(F.sum("transitions").alias("_total")), _ID)
    keys = mapping.select(_ID, KEY).distinct()
    listed = listed.join(keys, _ID).join(keys.select(F.col(_ID).alias("_next"), F.col(KEY).alias("next_key")), "_next")
    return listed.select(
        KEY, "rank", "next_key", "transitions", (F.col("transitions") / F.col("_total")).alias("share")
    )
