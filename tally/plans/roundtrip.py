"""Reports written in their text layouts and read back, and folder scans.

These jobs exercise the sinks end to end: what a downstream reader of the written
folders would see.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tally.plans.genres import genre_counts, genre_counts_loose, save_genre_counts, save_genre_counts_loose
from tally.plans.trips import save_weekday_totals, weekday_totals
from tally.plans.videos import save_top_rated_categories, top_rated_categories
from tally.sinks.text import write_key_value
from tally.sources.ingest import ingest_movies, ingest_ratings, ingest_videos
from tally.sources.lines import read_lines, read_movie_dir


def weekday_totals_written(spark: SparkSession, trip_lines: DataFrame, path: str) -> DataFrame:
    """Write the weekday report as key-value lines to ``path`` and read the lines back."""
    save_weekday_totals(weekday_totals(trip_lines).rows, path)
    return read_lines(spark, path)


def categories_written(spark: SparkSession, video_lines: DataFrame, path: str) -> DataFrame:
    """Write every category's mean rate as 'category avg_rating' lines and read them back.

    K is the number of categories, so the ranking keeps them all.
    """
    n_categories = ingest_videos(video_lines).rows.select("category").distinct().count()
    ranked = top_rated_categories(video_lines, max(int(n_categories), 1)).rows
    save_top_rated_categories(ranked, path)
    return read_lines(spark, path)


def loose_genres_written(spark: SparkSession, movie_lines: DataFrame, path: str) -> DataFrame:
    """Write the loose genre report as '(genre,n)' lines and read them back."""
    save_genre_counts_loose(genre_counts_loose(movie_lines), path)
    return read_lines(spark, path)


def write_modes_demo(spark: SparkSession, movie_lines: DataFrame, trip_lines: DataFrame, root: str) -> DataFrame:
    """Write the genre report, then the weekday report to the same folder, in each mode.

    'overwrite' leaves only the weekday lines; 'errorifexists' refuses the second
    write and leaves the genre lines. Output: ``mode, line`` of what each folder holds.
    """
    found = []
    for mode in ("overwrite", "errorifexists"):
        path = f"{root}/{mode}"
        save_genre_counts(genre_counts(movie_lines).rows, path)
        totals = weekday_totals(trip_lines).rows
        try:
            write_key_value(totals, ["base", "weekday"], ["trips", "active_vehicles"], path, mode)
        except AnalysisException:
            if mode == "overwrite":
                raise
        found.append(read_lines(spark, path).select(F.lit(mode).alias("mode"), "line"))
    return found[0].unionByName(found[1])


def movie_dir_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid ratings per movie id of a folder holding 'movies.dat' and 'ratings.dat'.

    Other files in the folder are not read. Movies without ratings give 0; ratings of
    unknown ids are not shown.
    """
    movie_lines, rating_lines = read_movie_dir(spark, folder)
    ids = ingest_movies(movie_lines).rows.select("movie_id").distinct()
    counts = ingest_ratings(rating_lines).rows.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    joined = ids.join(counts, "movie_id", "left")
    return joined.select("movie_id", F.coalesce("n_ratings", F.lit(0)).cast("bigint").alias("n_ratings"))
