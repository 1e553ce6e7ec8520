"""Readers and writers for the catalogue and play logs."""

from encore.sources.parquet import (
    CATALOGUE_COLUMNS,
    PLAY_COLUMNS,
    ListeningData,
    MissingColumnsError,
    current_version,
    publish_version,
    read_current,
    read_interactions,
    read_interactions_test,
    read_listening_data,
    read_table,
    read_tracks,
    read_tracks_previous,
    require_columns,
    store_version,
    table_path,
)

__all__ = [
    "CATALOGUE_COLUMNS",
    "PLAY_COLUMNS",
    "ListeningData",
    "MissingColumnsError",
    "current_version",
    "publish_version",
    "read_current",
    "read_interactions",
    "read_interactions_test",
    "read_listening_data",
    "read_table",
    "read_tracks",
    "read_tracks_previous",
    "require_columns",
    "store_version",
    "table_path",
]
