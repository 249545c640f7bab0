"""Scans of raw line tables and text files, and the ingest jobs that type them."""

from tally.sources.lines import (
    LINE_TABLES,
    number_lines,
    read_line_table,
    read_lines,
    read_movie_dir,
    table_path,
)
from tally.sources.ingest import (
    Parsed,
    ingest_movies,
    ingest_movies_loose,
    ingest_ratings,
    ingest_trips,
    ingest_trips_loose,
    ingest_videos,
)

__all__ = [
    "LINE_TABLES",
    "number_lines",
    "read_line_table",
    "read_lines",
    "read_movie_dir",
    "table_path",
    "Parsed",
    "ingest_movies",
    "ingest_movies_loose",
    "ingest_ratings",
    "ingest_trips",
    "ingest_trips_loose",
    "ingest_videos",
]
