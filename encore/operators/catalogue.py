"""Track identity: canonical keys, dense ids and catalogue hygiene.

Clients submit plays by recording msid.  An msid may be linked to a canonical
recording mbid, and several msids can share one mbid; those msids are one
track.  The *track key* of an msid is its mbid when it has one, else the msid
itself.  Only NULL means "no mbid": the empty string is a real key, and text
is compared exactly (no trimming or case folding).

The catalogue is meant to hold one row per msid but does not enforce it.
``catalogue_keys`` reduces it to one row per msid (the smallest non-NULL mbid
wins), so that a repeated or conflicting catalogue row never multiplies a play
when logs are joined to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.columns import track_key_of
from encore.operators.ids import dense_ids

MSID = "recording_msid"
MBID = "recording_mbid"
KEY = "track_key"


def with_track_key(tracks: DataFrame) -> DataFrame:
    """Every catalogue row, unchanged, plus ``track_key``."""
    return tracks.withColumn(KEY, track_key_of(MBID, MSID))


def catalogue_keys(tracks: DataFrame) -> DataFrame:
    """One row per non-NULL msid: ``recording_msid``, ``track_key``.

    The key is the msid's smallest non-NULL mbid (binary order, so the empty
    string sorts first), else the msid.
    """
    return (
        tracks.where(F.col(MSID).isNotNull())
        .groupBy(MSID)
        .agg(F.min(MBID).alias("_mbid"))
        .select(MSID, track_key_of("_mbid", MSID).alias(KEY))
    )


def track_dense_ids(tracks: DataFrame) -> DataFrame:
    """One row per distinct track key with ``track_id``, its 0-based position
    in ascending binary order of the keys."""
    return dense_ids(catalogue_keys(tracks), KEY, "track_id")


def track_mapping(tracks: DataFrame) -> DataFrame:
    """One row per msid: ``recording_msid``, ``track_key``, ``track_id``.

    Msids sharing a key share an id; ids are dense and do not depend on row
    order, repeats or partitioning.
    """
    keys = catalogue_keys(tracks)
    ids = dense_ids(keys, KEY, "track_id")
    return keys.join(ids, KEY).select(MSID, KEY, "track_id")


def mapping_drift(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Msids whose key or id differs between two mappings, or that only one holds.

    Columns: recording_msid, previous_key, previous_id, track_key, track_id; NULL on
    the side that lacks the msid.
    """
    before = previous.select(
        MSID, F.col(KEY).alias("previous_key"), F.col("track_id").alias("previous_id")
    )
    same = F.col("previous_key").eqNullSafe(F.col(KEY)) & F.col("previous_id").eqNullSafe(F.col("track_id"))
    return (
        before.join(current, MSID, "full")
        .where(~same)
        .select(MSID, "previous_key", "previous_id", KEY, "track_id")
    )


def clean_catalogue(tracks: DataFrame) -> DataFrame:
    """One row per non-NULL msid with the smallest non-NULL value of each column."""
    extra = [c for c in tracks.columns if c not in (MSID,)]
    return (
        tracks.where(F.col(MSID).isNotNull())
        .groupBy(MSID)
        .agg(*[F.min(c).alias(c) for c in extra])
    )


def catalogue_conflicts(tracks: DataFrame) -> DataFrame:
    """Msids whose rows carry two or more distinct mbid values (NULL is one value).

    Columns: recording_msid, n_rows, mbids (sorted distinct non-NULL mbids),
    has_null, track_key.
    """
    per_msid = (
        tracks.where(F.col(MSID).isNotNull())
        .groupBy(MSID, MBID)
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    summary = per_msid.groupBy(MSID).agg(
        F.sum("_rows").alias("n_rows"),
        F.array_sort(F.collect_list(MBID)).alias("mbids"),
        F.max(F.col(MBID).isNull()).alias("has_null"),
        F.count(F.lit(1)).alias("_values"),
        F.min(MBID).alias("_mbid"),
    )
    return summary.where(F.col("_values") >= 2).select(
        MSID,
        F.col("n_rows").cast("long").alias("n_rows"),
        "mbids",
        "has_null",
        track_key_of("_mbid", MSID).alias(KEY),
    )


def merged_keys(tracks: DataFrame) -> DataFrame:
    """Keys shared by two or more distinct msids: track_key, n_msids, msids (sorted)."""
    return (
        catalogue_keys(tracks)
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("n_msids"),
            F.array_sort(F.collect_list(MSID)).alias("msids"),
        )
        .where(F.col("n_msids") >= 2)
    )
