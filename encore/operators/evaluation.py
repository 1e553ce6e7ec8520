"""Offline evaluation of ranked lists against a held-out play log.

Relevance is binary: a recommended key is a hit when the user played it in
the held-out log.  Two conventions fix the denominators:

* ``set`` (the default): G is the user's set of distinct played keys;
  AP@k divides by min(|G|, k) and the ideal DCG has min(|G|, k) terms;
* ``list``: T is the user's resolved held-out plays with repeats, n = |T|;
  AP@k divides by n and the ideal DCG has min(n, k) terms.

Every test user counts in the mean, with 0 when nothing was hit, the list is
empty or the truth is empty.  The plan never pairs users with lists: the held-out
log is reduced to one row per (user, key), unresolved plays under a NULL key, and each
row gets its rank in the list from an equi-join (a broadcast of at most N rows for
a shared list, a join on (user, key) for per-user lists).  One aggregation per
user then gives the hits, the size of the truth and the users themselves, so the log
is read once.  Hits per user are bounded by the list length.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.functions.metrics import average_precision, hit_gain, hit_precision, ideal_dcg, ratio
from encore.operators.catalogue import KEY
from encore.operators.joins import lookup_join
from encore.operators.plays import USER, distinct_users, user_row_counts, user_track_stats

KS = (5, 10, 20, 50, 100)
SET = "set"
LIST = "list"


def _ks(ks: Sequence[int]):
    return F.array(*[F.lit(int(k)) for k in ks])


def test_users(test_plays: DataFrame) -> DataFrame:
    """``user_id``: every distinct non-NULL user of the held-out log, orphans included."""
    return distinct_users(test_plays)


def truth_pairs(test_plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """``user_id``, ``track_key``, ``plays``: resolved held-out plays per (user, key)."""
    return user_track_stats(test_plays, tracks)


def ground_truth(test_plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """``user_id``, ``truth`` (sorted distinct keys), ``n_plays`` for every test user.

    A user whose plays are all orphans gets an empty ``truth`` and 0 plays.
    """
    per_user = truth_pairs(test_plays, tracks).groupBy(USER).agg(
        F.array_sort(F.collect_list(KEY)).alias("truth"),
        F.sum("plays").cast("long").alias("n_plays"),
    )
    return test_users(test_plays).join(per_user, USER, "left").select(
        USER,
        F.coalesce("truth", F.array().cast("array<string>")).alias("truth"),
        F.coalesce("n_plays", F.lit(0)).cast("long").alias("n_plays"),
    )


def held_out_pairs(test_plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """``user_id``, ``track_key``, ``plays``: held-out plays per (user, key), unresolved ones
    under a NULL key, so that every test user is there."""
    return user_track_stats(test_plays, tracks, keep_orphans=True)


def rank_in_shared_list(pairs: DataFrame, ranking: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``pairs`` with the ``rank`` of their key in a list shared by all users, NULL if it isn't there.

    With ``by`` there is a list for each value of these columns.  The lists are short
    by construction and are broadcast.
    """
    return pairs.join(F.broadcast(ranking.select("rank", KEY, *by)), [*by, KEY], "left")


def rank_in_user_lists(pairs: DataFrame, recs: DataFrame) -> DataFrame:
    """``pairs`` with the ``rank`` of their key in the user's own list, NULL if it isn't there."""
    return pairs.join(recs.select(USER, "rank", KEY), [USER, KEY], "left")


def per_user_scores(
    ranked: DataFrame, ks: Sequence[int] = KS, convention: str = SET, by: Sequence[str] = (USER,)
) -> DataFrame:
    """``user_id``, ``k``, ``ap``, ``ndcg`` for every user in ``ranked`` and every k.

    ``ranked`` has the ``by`` columns, ``track_key``, ``plays`` and ``rank``, one row per held-out
    (user, key).  Users without a hit, or with unresolved plays only, score 0.
    """
    if convention not in (SET, LIST):
        raise ValueError(f"unknown convention {convention!r}")
    per_user = ranked.groupBy(*by).agg(
        F.array_sort(F.collect_list("rank")).alias("hits"),
        F.count(KEY).alias("n_keys"),
        F.coalesce(F.sum(F.when(F.col(KEY).isNotNull(), F.col("plays"))), F.lit(0)).alias("n_plays"),
    )
    scored = per_user.select("*", F.explode(_ks(ks)).alias("k")).withColumn(
        "hits", F.filter("hits", lambda rank: rank <= F.col("k"))
    )
    relevant = F.col("n_keys") if convention == SET else F.col("n_plays")
    capped = F.least(relevant, F.col("k"))
    return scored.select(
        *by,
        F.col("k").cast("int").alias("k"),
        average_precision(hit_precision("hits"), capped if convention == SET else relevant).alias("ap"),
        ratio(hit_gain("hits"), ideal_dcg(capped)).alias("ndcg"),
    )


def _means(scores: DataFrame, cohorts: dict[str, tuple[Column, Sequence[int]]]) -> DataFrame:
    """``cohort``, ``k``, ``n_users``, ``map``, ``ndcg`` of each named condition at its ks.

    One global aggregation computes all of them, so an empty cohort has its rows too.
    """
    def row(name: str, member: Column, k: int) -> Column:
        counted = member & (F.col("k") == k)
        n_users = F.count_if(counted)
        return F.struct(
            F.lit(name).alias("cohort"),
            F.lit(int(k)).alias("k"),
            n_users.alias("n_users"),
            *[
                ratio(F.coalesce(F.sum(F.when(counted, F.col(metric))), F.lit(0.0)), n_users).alias(name)
                for metric, name in (("ap", "map"), ("ndcg", "ndcg"))
            ],
        )

    rows = [row(name, member, k) for name, (member, ks) in cohorts.items() for k in ks]
    return scores.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def cohort_summary(
    scores: DataFrame,
    cohort: DataFrame | None = None,
    ks: Sequence[int] = KS,
    keep_empty: bool = True,
) -> DataFrame:
    """``k``, ``n_users``, ``map``, ``ndcg``: means over the users of ``scores``, or those of them
    in ``cohort``.  With ``keep_empty`` False an empty cohort gives no rows."""
    if cohort is not None:
        scores = scores.join(cohort.select(USER), USER, "left_semi")
    found = _means(scores, {"all": (F.lit(True), ks)}).drop("cohort")
    return found if keep_empty else found.where(F.col("n_users") > 0)


def all_and_cold_summary(
    scores: DataFrame,
    trained: DataFrame,
    ks: Sequence[int] = KS,
    cold_ks: Sequence[int] | None = None,
) -> DataFrame:
    """``cohort``, ``k``, ``n_users``, ``map``, ``ndcg`` for cohort 'all' (every user of
    ``scores``) at ``ks`` and cohort 'cold' (those not in ``trained``, distinct users) at
    ``cold_ks`` (default: the last k), the latter only when a cold user exists."""
    flagged = scores.join(trained.select(USER, F.lit(True).alias("_trained")), USER, "left")
    cohorts = {"all": (F.lit(True), ks), "cold": (F.col("_trained").isNull(), cold_ks or ks[-1:])}
    return _means(flagged, cohorts).where("cohort = 'all' or n_users > 0")


def cold_start_users(train_plays: DataFrame, test_plays: DataFrame) -> DataFrame:
    """``user_id``: test users with no training row at all (orphan rows count as presence)."""
    return test_users(test_plays).join(distinct_users(train_plays), USER, "left_anti")


def cold_start_interactions(train_plays: DataFrame, test_plays: DataFrame) -> DataFrame:
    """Every held-out row of a cold user, unchanged.

    The semi join goes through the skew-safe lookup join, since one cold user
    may hold many rows.
    """
    cold = cold_start_users(train_plays, test_plays)
    return lookup_join(test_plays, cold, USER, "left_semi")


def training_activity(train_plays: DataFrame, test_plays: DataFrame) -> DataFrame:
    """``user_id``, ``train_rows``: raw training rows of every test user, zero included."""
    return (
        test_users(test_plays)
        .join(user_row_counts(train_plays), USER, "left")
        .select(USER, F.coalesce("rows", F.lit(0)).cast("long").alias("train_rows"))
    )


def activity_bands(train_plays: DataFrame, test_plays: DataFrame) -> DataFrame:
    """``user_id``, ``band`` of every test user by raw training rows: ``cold`` (none),
    ``under_5``, ``under_50`` or ``more``."""
    rows = F.col("train_rows")
    band = F.when(rows == 0, "cold").when(rows < 5, "under_5").when(rows < 50, "under_50").otherwise("more")
    return training_activity(train_plays, test_plays).select(USER, band.alias("band"))


def banded_means(scores: dict[str, DataFrame], bands: DataFrame, ks: Sequence[int] = KS) -> DataFrame:
    """``band``, ``k``, ``n_users`` and, for each named model, ``<name>_map`` and ``<name>_ndcg``.

    Means are over all users of a band; users without a score count as zero.
    """
    grid = F.explode(F.array(*[F.lit(k) for k in ks])).alias("k")
    out = bands.groupBy("band").agg(F.count(F.lit(1)).alias("n_users")).select("band", grid, "n_users")
    for name, per_user in scores.items():
        sums = (
            per_user.join(bands, USER)
            .groupBy("band", "k")
            .agg(F.sum("ap").alias(f"{name}_map"), F.sum("ndcg").alias(f"{name}_ndcg"))
        )
        out = out.join(sums, ["band", "k"], "left")
    means = [
        (F.coalesce(f"{name}_{metric}", F.lit(0.0)) / F.col("n_users")).alias(f"{name}_{metric}")
        for name in scores
        for metric in ("map", "ndcg")
    ]
    return out.select("band", F.col("k").cast("int").alias("k"), "n_users", *means)


def low_activity_cohort(
    train_plays: DataFrame, test_plays: DataFrame, min_interactions: int = 5
) -> DataFrame:
    """``user_id``, ``train_rows``: test users with fewer than ``min_interactions``
    raw training rows, zero included.  A threshold of 1 gives the cold users."""
    return training_activity(train_plays, test_plays).where(F.col("train_rows") < min_interactions)


def attach_global_recs(ranking: DataFrame, test_plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """``user_id``, ``rank``, ``track_key``, ``hit``: every test user with the shared list.

    The output is users x list length by definition.  It is built by giving
    each user the list's ranks (a generator) and looking the keys up in the
    broadcast list; hits come from the truth pairs, not from a scan of all
    pairs.
    """
    listed = ranking.select(F.col("rank").cast("int").alias("rank"), KEY)
    length = listed.agg(F.max("rank")).scalar()
    users = test_users(test_plays)
    grid = users.select(USER, F.explode(F.sequence(F.lit(1), length)).alias("rank"))
    hits = truth_pairs(test_plays, tracks).join(F.broadcast(listed), KEY).select(
        USER, "rank", F.lit(True).alias("hit")
    )
    return (
        grid.join(F.broadcast(listed), "rank")
        .join(hits, [USER, "rank"], "left")
        .select(USER, "rank", KEY, F.coalesce("hit", F.lit(False)).alias("hit"))
    )


def attach_user_recs(recs: DataFrame, test_plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """``user_id``, ``rank``, ``track_key``, ``hit`` for each test user's own list.

    A test user without a list gets one row with NULL rank, key and hit; users
    with a list but no held-out row are absent.
    """
    users = test_users(test_plays)
    pairs = truth_pairs(test_plays, tracks).select(USER, KEY, F.lit(True).alias("hit"))
    listed = recs.select(USER, F.col("rank").cast("int").alias("rank"), KEY).join(
        users, USER, "left_semi"
    )
    with_hits = listed.join(pairs, [USER, KEY], "left").select(
        USER, "rank", KEY, F.coalesce("hit", F.lit(False)).alias("hit")
    )
    without = users.join(listed.select(USER).distinct(), USER, "left_anti").select(
        USER,
        F.lit(None).cast("int").alias("rank"),
        F.lit(None).cast("string").alias(KEY),
        F.lit(None).cast("boolean").alias("hit"),
    )
    return with_hits.unionByName(without)


def evaluate_shared_list(
    ranking: DataFrame,
    test_plays: DataFrame,
    tracks: DataFrame,
    ks: Sequence[int] = KS,
    convention: str = SET,
) -> DataFrame:
    """Scores of a list shared by all users: ``user_id``, ``k``, ``ap``, ``ndcg`` for every test user."""
    return per_user_scores(rank_in_shared_list(held_out_pairs(test_plays, tracks), ranking), ks, convention)


def evaluate_user_lists(
    recs: DataFrame,
    test_plays: DataFrame,
    tracks: DataFrame,
    ks: Sequence[int] = KS,
    convention: str = SET,
) -> DataFrame:
    """Scores of per-user lists (``user_id``, ``rank``, ``track_key``) for every test user."""
    return per_user_scores(rank_in_user_lists(held_out_pairs(test_plays, tracks), recs), ks, convention)
