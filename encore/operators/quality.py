"""Input hygiene: defect counts, cleaning and orphan reports.

Every check is an aggregation.  ``validate_inputs`` folds the copies of each row
first, map-side, and takes all checks of a table from that one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.operators.catalogue import MBID, MSID, catalogue_keys
from encore.operators.plays import USER, join_catalogue


def _folded(df: DataFrame) -> DataFrame:
    """The distinct rows of ``df`` with ``_rows``, how often each occurs."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_rows"))


def _checks(table_name: str, counts: DataFrame) -> DataFrame:
    """One row per column of the one-row table ``counts``, which names its check."""
    rows = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(check).alias("check_name"),
            F.coalesce(F.col(check), F.lit(0)).cast("long").alias("n_bad"),
        )
        for check in counts.columns
    ]
    return counts.select(F.inline(F.array(*rows)))


def msid_stats(plays: DataFrame) -> DataFrame:
    """``recording_msid``, ``plays``, ``users`` per non-NULL msid of a log.

    The log is reduced to (msid, user) first, so the hot recording costs one
    row per listener and task, not one per play.
    """
    pairs = (
        plays.where(F.col(MSID).isNotNull())
        .groupBy(MSID, USER)
        .agg(F.count(F.lit(1)).alias("_plays"))
    )
    return pairs.groupBy(MSID).agg(
        F.sum("_plays").cast("long").alias("plays"), F.count(USER).alias("users")
    )


def orphan_msids(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """``recording_msid``, ``plays``, ``users`` for each non-NULL msid missing from the catalogue."""
    known = catalogue_keys(tracks).select(MSID)
    return msid_stats(plays).join(known, MSID, "left_anti")


def _catalogue_checks(tracks: DataFrame) -> DataFrame:
    per_value = _folded(tracks).groupBy(MSID, MBID).agg(
        F.sum("_rows").alias("_n"), F.sum(F.col("_rows") - 1).alias("_repeats")
    )
    per_msid = per_value.groupBy(MSID).agg(
        F.sum("_n").alias("_n"), F.sum("_repeats").alias("_repeats"), F.count(F.lit(1)).alias("_values")
    )
    missing = F.col(MSID).isNull()
    return per_msid.agg(
        F.sum(F.when(missing, F.col("_n"))).alias("null_recording_msid"),
        F.sum("_repeats").alias("repeated_rows"),
        F.count_if(~missing & (F.col("_values") >= 2)).alias("conflicting_msids"),
    )


def _log_checks(log: DataFrame, known: DataFrame) -> DataFrame:
    per_msid = _folded(log).groupBy(MSID).agg(
        F.sum("_rows").alias("_n"),
        F.sum(F.col("_rows") - 1).alias("_repeats"),
        F.sum(F.when(F.col(USER).isNull(), F.col("_rows"))).alias("_no_user"),
    )
    found = per_msid.join(known.withColumn("_known", F.lit(True)), MSID, "left")
    missing = F.col(MSID).isNull()
    return found.agg(
        F.sum("_no_user").alias("null_user_id"),
        F.sum(F.when(missing, F.col("_n"))).alias("null_recording_msid"),
        F.sum(F.when(~missing & F.col("_known").isNull(), F.col("_n"))).alias("orphan_rows"),
        F.sum("_repeats").alias("repeated_rows"),
    )


def validate_inputs(tracks: DataFrame, logs: dict[str, DataFrame]) -> DataFrame:
    """``table_name``, ``check_name``, ``n_bad`` for every check, zeros included."""
    known = catalogue_keys(tracks).select(MSID)
    result = _checks("tracks", _catalogue_checks(tracks))
    for name, log in logs.items():
        result = result.unionByName(_checks(name, _log_checks(log, known)))
    return result


def clean_plays(plays: DataFrame, tracks: DataFrame) -> DataFrame:
    """Rows with a non-NULL user and an msid found in the catalogue, repeats kept."""
    with_user = plays.where(F.col(USER).isNotNull())
    return join_catalogue(with_user, tracks, "left_semi", keys_only=True).select(*plays.columns)


def orphan_report(tracks: DataFrame, logs: dict[str, DataFrame]) -> DataFrame:
    """``table_name``, ``recording_msid``, ``plays``, ``users`` per log and orphan msid."""
    parts = [
        orphan_msids(log, tracks).select(F.lit(name).alias("table_name"), MSID, "plays", "users")
        for name, log in logs.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result
