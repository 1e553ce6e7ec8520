"""Popularity models: one ranked list shared by every user.

Lists are ranked by score descending, then track key ascending (binary
order), and carry an explicit 1-based ``rank``.  The top-N selection is a
``orderBy(...).limit(n)``, which Spark runs as a per-task top-N followed by a
merge of at most N rows per task, so no task ever sorts the whole key space.
The N survivors are numbered by sorting them as one array of at most N
entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.columns import tie_rounded, utc_day_number
from encore.operators.catalogue import KEY, MSID, catalogue_keys
from encore.operators.ids import ordered_index
from encore.operators.plays import LISTENED, track_play_counts, user_track_stats
from encore.session import materialize

DEFAULT_N = 100
DAMPING = 0.5
TIME_WEIGHT = 0.3
PERIOD_DAYS = 30.0
#: Weights within one span of days differ by at most e to this power.
SPAN_EXPONENT = 30.0
MAX_SPAN = 1_000_000


def top_n(
    scores: DataFrame, score_col: str, n: int = DEFAULT_N, approximate_ties: bool = False
) -> DataFrame:
    """The ``n`` best keys of a (``track_key``, score) table with ``rank`` 1..n.

    With ``approximate_ties`` floating-point scores within about 1e-9 relative
    of each other count as tied and are ordered by key.
    """
    sort_score = tie_rounded(score_col) if approximate_ties else F.col(score_col)
    best = scores.orderBy(sort_score.desc(), F.asc(KEY)).limit(n)
    return number_bounded(best, -sort_score, [KEY, score_col])


def number_bounded(rows: DataFrame, ascending_key, columns: list[str]) -> DataFrame:
    """Number the rows of a small, bounded table 1.. by (``ascending_key``, track key).

    ``rows`` must already be cut to a fixed size (a ``limit``): its rows are
    gathered into one sorted array, which is exploded with positions.
    """
    entry = F.struct(ascending_key.alias("_order"), *[F.col(c) for c in columns])
    listed = rows.agg(F.sort_array(F.collect_list(entry)).alias("_list"))
    exploded = listed.select(F.posexplode("_list").alias("_pos", "_e"))
    return exploded.select(
        (F.col("_pos") + 1).cast("int").alias("rank"), *[F.col(f"_e.{c}").alias(c) for c in columns]
    )


def popularity_top_n(plays: DataFrame, tracks: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """``rank``, ``track_key``, ``plays``: the n most-played keys."""
    return top_n(track_play_counts(plays, tracks), "plays", n)


def popularity_predict(ranking: DataFrame, n: int | None = None) -> DataFrame:
    """The first ``n`` rows of a fitted list (all of it when ``n`` is None)."""
    return ranking if n is None else ranking.where(F.col("rank") <= n)


def damped_scores(plays: DataFrame, tracks: DataFrame, damping: float = DAMPING) -> DataFrame:
    """``track_key``, ``score`` = sum over listeners of (their plays of the key) ^ damping.

    Damping 1 gives play counts and damping 0 distinct listeners.  Rows with a
    NULL user are dropped.
    """
    return damped_sums(user_track_stats(plays, tracks), damping)


def damped_sums(matrix: DataFrame, damping: float = DAMPING) -> DataFrame:
    """The scores of ``damped_scores`` from a (``user_id``, ``track_key``, ``plays``) matrix."""
    return matrix.groupBy(KEY).agg(
        F.sum(F.pow(F.col("plays").cast("double"), F.lit(float(damping)))).alias("score")
    )


def popularity_damped(
    plays: DataFrame, tracks: DataFrame, n: int = DEFAULT_N, damping: float = DAMPING
) -> DataFrame:
    """``rank``, ``track_key``, ``score``: the n keys with the highest damped score."""
    return top_n(damped_scores(plays, tracks, damping), "score", n, approximate_ties=True)


def time_weighted_scores(
    plays: DataFrame,
    tracks: DataFrame,
    time_weight: float = TIME_WEIGHT,
    period_days: float = PERIOD_DAYS,
) -> DataFrame:
    """``track_key``, ``score`` = sum over resolved plays of exp(-w * age / period).

    ``age`` is the whole number of UTC days from a play's date to the latest
    date among resolved plays.  Weight 0 gives play counts.  The latest date is known
    only after the join, so plays are first weighed against the start of their span
    of days and added up per msid; spans are short enough for no weight to overflow.
    """
    rate = float(time_weight) / float(period_days)
    span = max(1, int(SPAN_EXPONENT / abs(rate))) if abs(rate) > SPAN_EXPONENT / MAX_SPAN else MAX_SPAN
    known = plays.where(F.col(MSID).isNotNull()).select(MSID, utc_day_number(LISTENED).alias("day"))
    start = (F.floor(F.col("day") / span) * span).alias("start")
    weight = F.exp(F.lit(rate) * (F.col("day") - F.col("start")))
    per_msid = known.select(MSID, "day", start).groupBy(MSID, "start").agg(
        F.sum(weight).alias("weight"), F.max("day").alias("day")
    )
    per_key = materialize(
        per_msid.join(catalogue_keys(tracks), MSID)
        .groupBy(KEY, "start")
        .agg(F.sum("weight").alias("weight"), F.max("day").alias("day"))
    )
    latest = per_key.agg(F.max("day")).scalar()
    return per_key.groupBy(KEY).agg(
        F.sum(F.col("weight") * F.exp(F.lit(rate) * (F.col("start") - latest))).alias("score")
    )


def popularity_time_weighted(
    plays: DataFrame,
    tracks: DataFrame,
    n: int = DEFAULT_N,
    time_weight: float = TIME_WEIGHT,
    period_days: float = PERIOD_DAYS,
) -> DataFrame:
    """``rank``, ``track_key``, ``score``: the n keys with the highest decayed count."""
    scores = time_weighted_scores(plays, tracks, time_weight, period_days)
    return top_n(scores, "score", n, approximate_ties=True)


def full_ranking(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Every key with a resolved play, ranked: ``rank`` (long), ``track_key``, ``plays``.

    Numbered with the range-partitioned index, never a single-task window.
    """
    counts = track_play_counts(plays, tracks)
    ranked = ordered_index(counts, [F.desc("plays"), F.asc(KEY)], "rank")
    return ranked.select((F.col("rank") + 1).alias("rank"), KEY, "plays")

