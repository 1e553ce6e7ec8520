"""Jobs over a dataset folder: inputs, catalogue hygiene, profiles, splits and sketches."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators import catalogue, features, plays, quality, sketches
from encore.operators.split import holdout_split as split_by_time
from encore.session import shared_root
from encore.sources import (
    read_interactions,
    read_interactions_test,
    read_listening_data,
    read_tracks,
    read_tracks_previous,
    store_version,
)

MAPPING_TABLE = "track_key_mapping"


def _logs(data) -> dict[str, DataFrame]:
    return {"interactions": data.interactions, "interactions_test": data.interactions_test}


def input_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three inputs with column checks and report rows and columns of each."""
    data = read_listening_data(spark, data_dir)
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"),
            F.col("n_rows").cast("long"),
            F.lit(len(df.columns)).cast("int").alias("n_columns"),
        )
        for name, df in (
            ("tracks", data.tracks),
            ("interactions", data.interactions),
            ("interactions_test", data.interactions_test),
        )
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def mapping_location(spark: SparkSession, data_dir: str) -> str:
    """Where the mapping of a dataset is stored: one folder per dataset under the shared folder."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_root(spark)}/tables/{MAPPING_TABLE}-{digest}"


def track_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored catalogue mapping: recording_msid, track_key, track_id.

    Each run stores a new version; results of earlier runs can still be read.
    """
    mapping = catalogue.track_mapping(read_tracks(spark, data_dir))
    return store_version(mapping, mapping_location(spark, data_dir))


def track_mapping_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Msids whose track key or id changed since the previous catalogue, so that stored
    ids can be corrected.

    Both mappings are stored, the new one as the current version.
    """
    path = f"{mapping_location(spark, data_dir)}-compared"
    previous = store_version(catalogue.track_mapping(read_tracks_previous(spark, data_dir)), path)
    current = store_version(catalogue.track_mapping(read_tracks(spark, data_dir)), path)
    return catalogue.mapping_drift(previous, current)


def clean_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """One catalogue row per msid."""
    tracks = read_tracks(spark, data_dir)
    return catalogue.clean_catalogue(tracks).select(
        "recording_msid", "recording_mbid", "artist_name", "track_name"
    )


def catalogue_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Msids whose catalogue rows disagree on the mbid."""
    return catalogue.catalogue_conflicts(read_tracks(spark, data_dir))


def track_merge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys merging several msids, with the training plays they gather."""
    tracks = read_tracks(spark, data_dir)
    counts = plays.track_play_counts(read_interactions(spark, data_dir), tracks)
    return (
        catalogue.merged_keys(tracks)
        .join(counts, "track_key", "left")
        .select(
            "track_key",
            F.col("n_msids").cast("long").alias("n_msids"),
            "msids",
            F.coalesce("plays", F.lit(0)).cast("long").alias("plays"),
        )
    )


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Msids named by plays but missing from the catalogue, per log."""
    data = read_listening_data(spark, data_dir)
    return quality.orphan_report(data.tracks, _logs(data))


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts of the catalogue and both logs."""
    data = read_listening_data(spark, data_dir)
    return quality.validate_inputs(data.tracks, _logs(data))


def clean_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable rows of both logs (known user and catalogue msid), repeats kept."""
    data = read_listening_data(spark, data_dir)
    parts = [
        quality.clean_plays(log, data.tracks).select(
            F.lit(name).alias("table_name"),
            "user_id",
            "recording_msid",
            "listened_at",
            "inserted_at",
        )
        for name, log in _logs(data).items()
    ]
    return parts[0].unionByName(parts[1])


def user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training user: plays, distinct tracks, first and last play."""
    return features.user_features(read_interactions(spark, data_dir), read_tracks(spark, data_dir))


def track_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per track key: plays, listeners, first and last play."""
    return features.track_features(read_interactions(spark, data_dir), read_tracks(spark, data_dir))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows tagged 'train' or 'test': each user's last fifth by time is 'test'."""
    return split_by_time(read_interactions(spark, data_dir))


def approx_track_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct listeners per track key."""
    return sketches.approx_track_listeners(
        read_interactions(spark, data_dir), read_tracks(spark, data_dir)
    )


def approx_user_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of rows per user in each log."""
    logs = {
        "interactions": read_interactions(spark, data_dir),
        "interactions_test": read_interactions_test(spark, data_dir),
    }
    return sketches.approx_user_activity_quantiles(logs)


def approx_distinct_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct users, msids and track keys per log."""
    data = read_listening_data(spark, data_dir)
    return sketches.approx_distinct_entities(data.tracks, _logs(data))


def approx_popularity_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most-played keys estimated with a bounded-memory frequent-items sketch."""
    return sketches.approx_popularity_top_n(
        read_interactions(spark, data_dir), read_tracks(spark, data_dir)
    )
