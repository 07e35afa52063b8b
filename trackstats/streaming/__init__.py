"""Structured Streaming jobs over landing export lines."""

from trackstats.streaming.jobs import (
    export_lines_stream,
    stream_artist_counts,
    stream_hourly_export_counts,
    stream_ingest_exports,
    stream_top_tracks,
)

__all__ = [
    "export_lines_stream",
    "stream_artist_counts",
    "stream_hourly_export_counts",
    "stream_ingest_exports",
    "stream_top_tracks",
]
