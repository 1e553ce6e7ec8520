"""Streaming versions of the counting jobs.

The play log is read as a file stream in arrival order (oldest files first,
optionally a few files per micro-batch).  Plays are counted by the msid they name, so
no play is joined with anything while it streams; the catalogue turns msids into
track keys when the result is read.  A recording with a third of all plays is one
row there, and a changed catalogue needs no recount.

No watermark is set on play time: plays can arrive months late (imported
history even years), and every play must count in its own day, so no row is
ever dropped for lateness.  State is bounded by the number of groups (msids,
(user, msid) pairs or (day, msid) pairs), not by the number of plays.

Every job takes a ``state_dir``.  Running it again with the same folder
resumes where the last run stopped; a new folder starts from scratch.  Each
job returns the final state as a batch DataFrame read from the durable
output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.columns import utc_date
from encore.operators.catalogue import KEY, MSID, catalogue_keys
from encore.operators.joins import lookup_join
from encore.operators.personal import DEFAULT_N
from encore.operators.plays import LISTENED, USER, join_catalogue
from encore.operators.popularity import top_n
from encore.streaming.state import BATCH, latest_state, read_written, run_to_completion, write_batch

PLAY_SCHEMA = "user_id bigint, recording_msid string, listened_at timestamp, inserted_at timestamp"


def play_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
    schema: str | None = None,
) -> DataFrame:
    """A play log as a stream of Parquet files, oldest first.

    ``folder`` may be a pattern that matches files or folders.
    """
    reader = spark.readStream.schema(schema or PLAY_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder)


def _running(stream: DataFrame, groups: Sequence[str], state_dir: str, **more: Column) -> DataFrame:
    """Count the ``plays`` of each group in all that the stream holds now, with ``more`` aggregates."""
    aggs = {"plays": F.count(F.lit(1)), **more}
    state = stream.groupBy(*groups).agg(*[value.alias(name) for name, value in aggs.items()])
    schema = ", ".join(f"{name} {kind}" for name, kind in state.dtypes)
    run_to_completion(state, state_dir)
    return latest_state(stream.sparkSession, state_dir, groups, list(aggs), schema)


def _plays_by_key(counts: DataFrame, tracks: DataFrame, groups: Sequence[str], how: str = "inner") -> DataFrame:
    """Counts per msid added up by track key within ``groups``."""
    resolved = join_catalogue(counts, tracks, how)
    return resolved.groupBy(*groups, KEY).agg(F.sum("plays").cast("long").alias("plays"))


def track_play_counts(stream: DataFrame, tracks: DataFrame, state_dir: str) -> DataFrame:
    """Running resolved plays per key: ``track_key``, ``plays``."""
    counts = _running(stream.where(F.col(MSID).isNotNull()), [MSID], state_dir)
    return _plays_by_key(counts, tracks, [])


def interaction_matrix(stream: DataFrame, tracks: DataFrame, state_dir: str) -> DataFrame:
    """Running (user, key) play counts: ``user_id``, ``track_key``, ``plays``."""
    named = stream.where(F.col(USER).isNotNull() & F.col(MSID).isNotNull())
    return _plays_by_key(_running(named, [USER, MSID], state_dir), tracks, [USER])


def daily_track_plays(stream: DataFrame, tracks: DataFrame, state_dir: str) -> DataFrame:
    """Running plays per (UTC play date, key): ``play_date``, ``track_key``, ``plays``."""
    dated = stream.where(F.col(MSID).isNotNull()).withColumn("play_date", utc_date(LISTENED))
    return _plays_by_key(_running(dated, ["play_date", MSID], state_dir), tracks, ["play_date"])


def ground_truth(stream: DataFrame, tracks: DataFrame, state_dir: str) -> DataFrame:
    """Running truth sets: ``user_id``, ``truth`` (sorted keys), ``n_plays``.

    Plays without a track stay under a NULL key, so that a user who has only these
    still has a row, with an empty set.
    """
    counts = _running(stream.where(F.col(USER).isNotNull()), [USER, MSID], state_dir)
    return _plays_by_key(counts, tracks, [USER], "left").groupBy(USER).agg(
        F.array_sort(F.collect_list(KEY)).alias("truth"),
        F.coalesce(F.sum(F.when(F.col(KEY).isNotNull(), F.col("plays"))), F.lit(0))
        .cast("long")
        .alias("n_plays"),
    )


def user_features(stream: DataFrame, tracks: DataFrame, state_dir: str) -> DataFrame:
    """Running listening profiles: ``user_id``, ``plays``, ``distinct_tracks``,
    ``first_play``, ``last_play``."""
    times = {"first_play": F.min(LISTENED), "last_play": F.max(LISTENED)}
    named = stream.where(F.col(USER).isNotNull() & F.col(MSID).isNotNull())
    stats = join_catalogue(_running(named, [USER, MSID], state_dir, **times), tracks, "inner")
    return stats.groupBy(USER).agg(
        F.sum("plays").cast("long").alias("plays"),
        F.countDistinct(KEY).alias("distinct_tracks"),
        F.min("first_play").alias("first_play"),
        F.max("last_play").alias("last_play"),
    )


def popularity_top_n(
    stream: DataFrame, tracks: DataFrame, state_dir: str, n: int = DEFAULT_N
) -> DataFrame:
    """The current top-``n`` list: ``rank``, ``track_key``, ``plays``."""
    return top_n(track_play_counts(stream, tracks, state_dir), "plays", n)


def resolve_quarantine(stream: DataFrame, tracks: DataFrame, state_dir: str) -> DataFrame:
    """Resolved good rows (the four play columns plus ``track_key``).

    Bad rows go once each to ``<state_dir>/quarantine`` with ``reason``, the
    first failing check of ``null_user_id``, ``null_recording_msid`` and
    ``orphan``.  Good rows go to ``<state_dir>/good``.  Both are written per
    batch id, so a replayed batch replaces its own rows.
    """
    spark = stream.sparkSession
    keys = catalogue_keys(tracks).persist()
    good_dir = f"{state_dir.rstrip('/')}/good"
    bad_dir = f"{state_dir.rstrip('/')}/quarantine"
    columns = stream.columns

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        resolved = lookup_join(batch, keys, MSID, "left").select(*columns, KEY)
        reason = (
            F.when(F.col(USER).isNull(), F.lit("null_user_id"))
            .when(F.col(MSID).isNull(), F.lit("null_recording_msid"))
            .when(F.col(KEY).isNull(), F.lit("orphan"))
        )
        tagged = resolved.withColumn("reason", reason).persist()
        write_batch(tagged.where(F.col("reason").isNull()).drop("reason"), good_dir, batch_id)
        write_batch(
            tagged.where(F.col("reason").isNotNull()).drop(KEY), bad_dir, batch_id
        )
        tagged.unpersist()

    run_to_completion(stream, state_dir, on_batch=on_batch, output_mode="append")
    keys.unpersist()
    good = read_written(spark, good_dir)
    if good is None:
        return spark.createDataFrame(
            [], "user_id bigint, recording_msid string, listened_at timestamp, "
            "inserted_at timestamp, track_key string"
        )
    return good.drop(BATCH).select(*columns, KEY)


def quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    """The quarantined rows of a ``resolve_quarantine`` run, with ``reason``."""
    return spark.read.parquet(f"{state_dir.rstrip('/')}/quarantine").drop(BATCH)
