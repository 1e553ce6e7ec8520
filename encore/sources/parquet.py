"""Parquet sources and sinks for listening data.

A listening dataset is a folder holding three Parquet tables:

* ``tracks`` - the catalogue of submitted recordings,
* ``interactions`` - the training play log,
* ``interactions_test`` - the held-out play log.

Readers check the columns the models need up front, so a wrong input fails
before any job runs, and keep every other column for the caller.
"""

from __future__ import annotations

import os
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CATALOGUE_COLUMNS = ("recording_msid", "recording_mbid")
PLAY_COLUMNS = ("user_id", "recording_msid")

TRACKS = "tracks"
TRACKS_PREVIOUS = "tracks_previous"
INTERACTIONS = "interactions"
INTERACTIONS_TEST = "interactions_test"


class MissingColumnsError(ValueError):
    """An input table lacks a column the job requires."""


def require_columns(df: DataFrame, required, table_name: str) -> DataFrame:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks required column(s) {missing}; it has {df.columns}"
        )
    return df


def read_table(spark: SparkSession, path: str, required=(), table_name: str | None = None) -> DataFrame:
    """Read one Parquet table and check that ``required`` columns exist."""
    df = spark.read.parquet(path)
    return require_columns(df, required, table_name or os.path.basename(path))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


@dataclass(frozen=True)
class ListeningData:
    """The catalogue and both play logs of one dataset."""

    tracks: DataFrame
    interactions: DataFrame
    interactions_test: DataFrame


def read_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, TRACKS), CATALOGUE_COLUMNS, TRACKS)


def read_tracks_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue as it stood before its last update."""
    return read_table(spark, table_path(data_dir, TRACKS_PREVIOUS), CATALOGUE_COLUMNS, TRACKS_PREVIOUS)


def read_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, INTERACTIONS), PLAY_COLUMNS, INTERACTIONS)


def read_interactions_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(
        spark, table_path(data_dir, INTERACTIONS_TEST), PLAY_COLUMNS, INTERACTIONS_TEST
    )


def read_listening_data(spark: SparkSession, data_dir: str) -> ListeningData:
    """Read the three tables of a dataset folder with required-column checks."""
    return ListeningData(
        tracks=read_tracks(spark, data_dir),
        interactions=read_interactions(spark, data_dir),
        interactions_test=read_interactions_test(spark, data_dir),
    )


def publish_version(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Let ``write`` fill a new folder under ``path``, make that the current version and return it.

    Every version has a folder of its own and is listed in ``path/versions`` once it is
    complete.  So results that still read an earlier version stay valid, and a
    writer that fails leaves the current one as it is.  Old versions are kept.
    """
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    write(f"{path}/{version}")
    spark.range(1).select(F.lit(version).alias("version")).write.mode("append").parquet(f"{path}/versions")
    return f"{path}/{version}"


def current_version(spark: SparkSession, path: str) -> str:
    """The folder that was published last under ``path``; fails if there is none."""
    return f"{path}/{spark.read.parquet(f'{path}/versions').agg(F.max('version')).first()[0]}"


def store_version(df: DataFrame, path: str) -> DataFrame:
    """Store ``df`` under ``path`` as its current version and return the stored table."""
    return df.sparkSession.read.parquet(publish_version(df.sparkSession, path, df.write.parquet))


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The table that ``store_version`` stored last under ``path``; fails if there is none."""
    return spark.read.parquet(current_version(spark, path))
