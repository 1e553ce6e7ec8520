"""Streaming jobs over a dataset folder.

Each job streams one play log of the folder in arrival order, runs until the
log is consumed and returns the final state.  The log may be one file or a
folder of files.  State lives under the session's shared folder, named after
the job and the dataset folder, together with the size and time of every input
file it was built from:

* if the log only gained files, the job resumes and reads just these;
* if a log file was changed or removed, it starts anew.

Counts are kept by msid and meet the current catalogue when they are read.  Only the
job that stores resolved plays also starts anew when the catalogue changed.

State outlives the application only where ``spark.checkpoint.dir`` is set; a
folder given with ``setCheckpointDir`` is new for each application.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.session import shared_root
from encore.sources import read_table, read_tracks
from encore.sources.parquet import INTERACTIONS, INTERACTIONS_TEST, TRACKS, table_path
from encore.streaming import jobs

#: Part of every state folder's name; raised when old state no longer fits the jobs.
STATE_VERSION = 3
LOG_COLUMNS = ("user_id", "recording_msid", "listened_at", "inserted_at")
_INPUTS = "generation int, input string, path string, length long, modified timestamp"


def _files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    found = spark.read.format("binaryFile").load(table_path(data_dir, name))
    return found.select(
        F.lit(name).alias("input"), "path", "length", F.col("modificationTime").alias("modified")
    )


def job_folder(
    spark: SparkSession, name: str, data_dir: str, log: str = INTERACTIONS, with_catalogue: bool = False
) -> str:
    """The state folder that fits the log, and the catalogue if asked, as they are now."""
    digest = hashlib.sha1(f"{STATE_VERSION}:{data_dir.rstrip('/')}".encode()).hexdigest()[:16]
    root = f"{shared_root(spark)}/streams/{name}-{digest}"
    now = _files(spark, data_dir, log)
    if with_catalogue:
        now = now.union(_files(spark, data_dir, TRACKS))
    # an empty first part makes the table readable before anything was noted
    spark.createDataFrame([], _INPUTS).write.mode("append").parquet(f"{root}/inputs")
    noted = spark.read.schema(_INPUTS).parquet(f"{root}/inputs")
    generation = noted.agg(F.coalesce(F.max("generation"), F.lit(0))).first()[0]
    noted = noted.where(F.col("generation") == generation).drop("generation")
    added = now.exceptAll(noted)
    if not noted.exceptAll(now).isEmpty() or (
        not noted.isEmpty() and not added.where(F.col("input") == TRACKS).isEmpty()
    ):
        generation, added = generation + 1, now
    added = added.select(F.lit(generation).cast("int").alias("generation"), "*")
    spark.createDataFrame(added.collect(), _INPUTS).write.mode("append").parquet(f"{root}/inputs")
    return f"{root}/{generation}"


def _stream(spark: SparkSession, data_dir: str, log: str) -> DataFrame:
    path = table_path(data_dir, log)
    read_table(spark, path, LOG_COLUMNS, log)
    # as a pattern the path may name a file or a folder; a stream takes a plain one for a folder
    return jobs.play_stream(spark, f"{path[:-1]}[{path[-1]}]")


def streaming_track_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running resolved plays per track key, as training plays arrive."""
    return jobs.track_play_counts(
        _stream(spark, data_dir, INTERACTIONS),
        read_tracks(spark, data_dir),
        job_folder(spark, "streaming-track-play-counts", data_dir),
    )


def streaming_interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running user-by-track play counts."""
    return jobs.interaction_matrix(
        _stream(spark, data_dir, INTERACTIONS),
        read_tracks(spark, data_dir),
        job_folder(spark, "streaming-interaction-matrix", data_dir),
    )


def streaming_daily_track_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running plays per UTC play date and track key; late plays count in their own day."""
    return jobs.daily_track_plays(
        _stream(spark, data_dir, INTERACTIONS),
        read_tracks(spark, data_dir),
        job_folder(spark, "streaming-daily-track-plays", data_dir),
    )


def streaming_popularity_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most-played top-100 list, kept current as plays arrive."""
    return jobs.popularity_top_n(
        _stream(spark, data_dir, INTERACTIONS),
        read_tracks(spark, data_dir),
        job_folder(spark, "streaming-popularity-top-n", data_dir),
    )


def streaming_resolve_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving plays resolved to keys; unusable rows are quarantined with a reason."""
    return jobs.resolve_quarantine(
        _stream(spark, data_dir, INTERACTIONS),
        read_tracks(spark, data_dir),
        job_folder(spark, "streaming-resolve-quarantine", data_dir, with_catalogue=True),
    )


def streaming_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-user truth sets of the held-out log."""
    return jobs.ground_truth(
        _stream(spark, data_dir, INTERACTIONS_TEST),
        read_tracks(spark, data_dir),
        job_folder(spark, "streaming-ground-truth", data_dir, INTERACTIONS_TEST),
    )


def streaming_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-user listening profiles."""
    return jobs.user_features(
        _stream(spark, data_dir, INTERACTIONS),
        read_tracks(spark, data_dir),
        job_folder(spark, "streaming-user-features", data_dir),
    )
