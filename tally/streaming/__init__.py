"""Incremental (Structured Streaming) versions of the reports."""

from tally.streaming.incremental import (
    current_genre_counts,
    current_movie_rating_stats,
    current_ranking,
    current_weekday_totals,
    genre_counts_stream,
    line_stream,
    movie_rating_stats_stream,
    top_rated_categories_stream,
    top_rated_movies_stream,
    weekday_totals_stream,
)
from tally.streaming.windowed import daily_trips_stream, open_days

__all__ = [
    "current_genre_counts",
    "current_movie_rating_stats",
    "current_ranking",
    "current_weekday_totals",
    "genre_counts_stream",
    "line_stream",
    "movie_rating_stats_stream",
    "top_rated_categories_stream",
    "top_rated_movies_stream",
    "weekday_totals_stream",
    "daily_trips_stream",
    "open_days",
]
