"""Per-user rankings built from play counts.

* ``personal_top_tracks``: each user's own most-played tracks, a baseline that
  assumes people keep listening to what they already play;
* ``rerank_unseen``: the global popularity order with each user's already
  played tracks removed, and ``rank_among_unseen``, its ranks without the lists.

Per-user top-N uses ``row_number() <= N`` over a window partitioned by user;
Spark turns the filter into a group limit that runs before the shuffle, so
even a user with a huge history ships at most N rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.operators.catalogue import KEY
from encore.operators.joins import lookup_join
from encore.operators.plays import USER

DEFAULT_N = 100


def personal_top_tracks(matrix: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """``user_id``, ``rank``, ``track_key``, ``plays``: each user's ``n`` most-played keys
    (plays descending, key ascending)."""
    order = Window.partitionBy(USER).orderBy(F.desc("plays"), F.asc(KEY))
    ranked = matrix.select(USER, KEY, "plays", F.row_number().over(order).alias("rank"))
    return ranked.where(F.col("rank") <= n).select(
        USER, F.col("rank").cast("int").alias("rank"), KEY, F.col("plays").cast("long")
    )


def _ranks(ranking: DataFrame) -> DataFrame:
    return ranking.select(F.col("rank").cast("long").alias("rank"), KEY)


def rerank_unseen(
    ranking: DataFrame, matrix: DataFrame, users: DataFrame, n: int = DEFAULT_N
) -> DataFrame:
    """``user_id``, ``rank``, ``track_key``: for each user in ``users``, the first ``n``
    keys of ``ranking`` (rank 1..K, every key) they did not play, renumbered 1...

    The unseen keys are the gaps between the ranks a user played.  The gap before
    the j-th played rank moves up by j - 1 places and is cut where its new ranks
    pass ``n``, so only rows of the result are ever generated.  An end mark after
    the last rank closes the last gap; users who played nothing have that one gap.
    """
    listed = _ranks(ranking)
    wanted = users.select(USER).distinct()
    total = ranking.agg(F.coalesce(F.max("rank"), F.lit(0)).cast("long")).scalar()
    # a key has one row per user at most, so no key needs a join of its own
    played = lookup_join(matrix.select(USER, KEY), listed, KEY, "inner", hot_keys=0).join(wanted, USER, "left_semi")
    marks = played.select(USER, "rank").unionByName(wanted.select(USER, (total + 1).alias("rank")))
    order = Window.partitionBy(USER).orderBy("rank")
    gaps = marks.select(
        USER,
        (F.lag("rank", 1, 0).over(order) + 1).alias("_first"),
        (F.col("rank") - 1).alias("_last"),
        (F.row_number().over(order) - 1).alias("_played"),
    ).withColumn("_last", F.least(F.col("_last"), F.col("_played") + n))
    unseen = gaps.where(F.col("_first") <= F.col("_last")).select(
        USER, "_played", F.explode(F.sequence("_first", "_last")).alias("rank")
    )
    return lookup_join(unseen, listed, "rank", "inner").select(
        USER, (F.col("rank") - F.col("_played")).cast("int").alias("rank"), KEY
    )


def rank_among_unseen(pairs: DataFrame, ranking: DataFrame, matrix: DataFrame, n: int = DEFAULT_N) -> DataFrame:
    """``pairs`` with the ``rank`` that their key has in the list of ``rerank_unseen``, NULL if it isn't there.

    A key's rank in a user's list is its global rank less the number of keys above
    it that the user played, so no list is built.
    """
    played = matrix.select(USER, KEY, F.lit(True).alias("_played"))
    ranked = lookup_join(pairs.join(played, [USER, KEY], "full"), _ranks(ranking), KEY, hot_keys=0)
    above = F.count("_played").over(Window.partitionBy(USER).orderBy("rank"))
    moved = F.when(F.col("_played").isNull(), F.col("rank") - above).cast("int")
    return ranked.withColumn("rank", F.when(moved <= n, moved)).where("plays is not null").select(*pairs.columns, "rank")
