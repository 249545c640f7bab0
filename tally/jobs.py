"""Ready-to-run jobs over a data folder holding the four line tables.

Every function takes ``(spark, data_dir)``, reads the Parquet line tables it needs from
``data_dir`` (``movie_lines.parquet``, ``rating_lines.parquet``, ``trip_lines.parquet``,
``video_lines.parquet``) and returns the report DataFrame. Ranked reports use
``DEFAULT_K`` unless called with another ``k``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tally.operators.calendar import with_weekday
from tally.operators.aggregate import count_by, sum_by
from tally.operators.tags import explode_tags, filter_by_tag
from tally.plans import genres, movies, quality, recommendations, trips, videos
from tally.sources.ingest import (
    ingest_movies,
    ingest_movies_loose,
    ingest_ratings,
    ingest_trips,
    ingest_trips_loose,
    ingest_videos,
)
from tally.sources.lines import read_line_table, table_path

DEFAULT_K = 10
DEFAULT_CATEGORY_K = 3
FORECAST_FROM = date(2015, 6, 1)


def _lines(spark: SparkSession, data_dir: str, relation: str) -> DataFrame:
    return read_line_table(spark, table_path(data_dir, relation))


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre report, strict dialect."""
    return genres.genre_counts(_lines(spark, data_dir, "movies")).rows


def genre_counts_loose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre report, loose dialect."""
    return genres.genre_counts_loose(_lines(spark, data_dir, "movies"))


def weekday_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and vehicles per base and weekday, strict dialect."""
    return trips.weekday_totals(_lines(spark, data_dir, "trips")).rows


def weekday_totals_loose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and vehicles per base and weekday, loose dialect."""
    return trips.weekday_totals_loose(_lines(spark, data_dir, "trips")).rows


def top_rated_movies(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, tag: str = movies.DEFAULT_TAG) -> DataFrame:
    """The K best-rated movies carrying ``tag``."""
    report = movies.top_rated_movies(_lines(spark, data_dir, "movies"), _lines(spark, data_dir, "ratings"), k, tag)
    return report.rows.select("movie_id", "title", "avg_rating")


def top_rated_categories(spark: SparkSession, data_dir: str, k: int = DEFAULT_CATEGORY_K) -> DataFrame:
    """The K video categories with the highest mean rate."""
    return videos.top_rated_categories(_lines(spark, data_dir, "videos"), k).rows.select("category", "avg_rating")


def ingest_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed movie rows, strict dialect."""
    return ingest_movies(_lines(spark, data_dir, "movies")).rows


def ingest_movies_loose_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre lists of every movie line, loose dialect."""
    return ingest_movies_loose(_lines(spark, data_dir, "movies"))


def ingest_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rating rows."""
    return ingest_ratings(_lines(spark, data_dir, "ratings")).rows


def ingest_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trip rows, strict dialect."""
    return ingest_trips(_lines(spark, data_dir, "trips")).rows


def ingest_trips_loose_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trip rows, loose dialect."""
    return ingest_trips_loose(_lines(spark, data_dir, "trips")).rows


def ingest_videos_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category and rate rows of valid video lines."""
    return ingest_videos(_lines(spark, data_dir, "videos")).rows


def explode_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per genre list element of every valid movie line."""
    rows = ingest_movies(_lines(spark, data_dir, "movies")).rows
    return explode_tags(rows.select("line_id", "movie_id", "genres"))


def filter_by_tag_job(spark: SparkSession, data_dir: str, tag: str = movies.DEFAULT_TAG) -> DataFrame:
    """Valid movie lines whose genre list holds ``tag``."""
    rows = ingest_movies(_lines(spark, data_dir, "movies")).rows
    return filter_by_tag(rows, tag).select("line_id", "movie_id", "title")


def with_weekday_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday number and label of every valid trip line."""
    rows = ingest_trips(_lines(spark, data_dir, "trips")).rows
    return with_weekday(rows).select("line_id", "weekday_num", "weekday")


def count_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid rating rows per (movie id, user id)."""
    return count_by(ingest_ratings(_lines(spark, data_dir, "ratings")).rows, ["movie_id", "user_id"])


def sum_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip and vehicle sums per (base, date text)."""
    rows = ingest_trips(_lines(spark, data_dir, "trips")).rows
    return sum_by(rows, ["base", "date_text"], trips.MEASURES)


def mean_by_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and mean per movie id and per video category."""
    video_rows = ingest_videos(_lines(spark, data_dir, "videos")).rows
    return movies.rating_means_by_source(_lines(spark, data_dir, "ratings"), video_rows)


def top_k_job(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The K movie ids with the highest mean rating."""
    return movies.top_movie_means(_lines(spark, data_dir, "ratings"), k)


def order_by_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of every weekday_totals row in the written report order."""
    return trips.weekday_report_positions(weekday_totals(spark, data_dir))


def fixed_decimal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's mean rating with one and four decimals, half up."""
    return movies.fixed_decimal_means(_lines(spark, data_dir, "ratings"))


def join_ratings_job(spark: SparkSession, data_dir: str, tag: str = movies.DEFAULT_TAG) -> DataFrame:
    """Tagged movies with their individual ratings; unrated movies kept."""
    return movies.tagged_movie_ratings(_lines(spark, data_dir, "movies"), _lines(spark, data_dir, "ratings"), tag)


def duplicate_movie_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movie ids on several valid lines."""
    return movies.duplicate_movie_ids(_lines(spark, data_dir, "movies"))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings whose movie id names no movie."""
    return movies.orphan_ratings(_lines(spark, data_dir, "movies"), _lines(spark, data_dir, "ratings"))


def unrated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Movies without a valid rating."""
    return movies.unrated_movies(_lines(spark, data_dir, "movies"), _lines(spark, data_dir, "ratings"))


def bad_trip_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid trip lines without a readable date, per base."""
    return trips.bad_trip_dates(_lines(spark, data_dir, "trips"))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every movie with its rating count, sum and mean."""
    return movies.movie_rating_stats(_lines(spark, data_dir, "movies"), _lines(spark, data_dir, "ratings"))


def genre_mean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rating and rating count per genre."""
    return movies.genre_mean_ratings(_lines(spark, data_dir, "movies"), _lines(spark, data_dir, "ratings"))


def top_rated_movies_by_genre(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The top-K movie ranking of every genre."""
    return movies.top_rated_movies_by_genre(_lines(spark, data_dir, "movies"), _lines(spark, data_dir, "ratings"), k)


def most_rated_movies(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The K movie ids with the most valid ratings."""
    return movies.most_rated_movies(_lines(spark, data_dir, "ratings"), k)


def weekday_totals_all_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and vehicles per weekday over all bases."""
    return trips.weekday_totals_all_bases(weekday_totals(spark, data_dir))


def top_bases_by_trips(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The K bases with the most trips."""
    return trips.top_bases_by_trips(_lines(spark, data_dir, "trips"), k)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid video lines, rate sum and zero rates per category."""
    return videos.category_counts(_lines(spark, data_dir, "videos"))


def genre_movie_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct movies per genre."""
    return genres.genre_movie_counts(_lines(spark, data_dir, "movies"))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per movie id and rating value."""
    return movies.rating_histogram(_lines(spark, data_dir, "ratings"))


def heavy_raters(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The K most active users."""
    return movies.heavy_raters(_lines(spark, data_dir, "ratings"), k)


def dialect_diff_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genres whose strict and loose counts differ."""
    return genres.dialect_diff_genres(_lines(spark, data_dir, "movies"))


def dialect_diff_weekday_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base and weekday cells whose strict and loose sums differ."""
    return trips.dialect_diff_weekday_totals(_lines(spark, data_dir, "trips"))


def late_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late trip lines per base."""
    return trips.late_trip_lines(_lines(spark, data_dir, "trips"))


def late_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines per whole day of lag."""
    return movies.late_rating_lines(_lines(spark, data_dir, "ratings"))


def monthly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings, distinct movies and mean rating per calendar month."""
    return movies.monthly_ratings(_lines(spark, data_dir, "ratings"))


def bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed line of the four inputs."""
    return quality.bad_lines(*[_lines(spark, data_dir, r) for r in ("movies", "ratings", "trips", "videos")])


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts per input: read, blank, valid, malformed, repeated."""
    return quality.input_profile(*[_lines(spark, data_dir, r) for r in ("movies", "ratings", "trips", "videos")])


def approx_distinct_raters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct raters per movie id."""
    return movies.approx_distinct_raters(_lines(spark, data_dir, "ratings"))


def approx_category_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median rate per category."""
    return videos.approx_category_median(_lines(spark, data_dir, "videos"))


def approx_weekday_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampled estimate of trips per base and weekday."""
    return trips.approx_weekday_totals(_lines(spark, data_dir, "trips"))


def sink_key_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekday report written as key-value lines to a fresh folder, read back."""
    from tally.plans.roundtrip import weekday_totals_written
    from tally.session import fresh_folder

    return weekday_totals_written(spark, _lines(spark, data_dir, "trips"), fresh_folder(spark, "weekday-totals"))


def sink_spaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category's mean rate written as spaced lines to a fresh folder, read back."""
    from tally.plans.roundtrip import categories_written
    from tally.session import fresh_folder

    return categories_written(spark, _lines(spark, data_dir, "videos"), fresh_folder(spark, "categories"))


def sink_tuples(spark: SparkSession, data_dir: str) -> DataFrame:
    """The loose genre report written as tuple lines to a fresh folder, read back."""
    from tally.plans.roundtrip import loose_genres_written
    from tally.session import fresh_folder

    return loose_genres_written(spark, _lines(spark, data_dir, "movies"), fresh_folder(spark, "genres-loose"))


def sink_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a folder holds after a second write in 'overwrite' and in 'errorifexists' mode."""
    from tally.plans.roundtrip import write_modes_demo
    from tally.session import fresh_folder

    return write_modes_demo(
        spark, _lines(spark, data_dir, "movies"), _lines(spark, data_dir, "trips"), fresh_folder(spark, "modes")
    )


def report_suite(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """Run the four reports into a fresh output root and summarize what was written."""
    from tally.plans.suite import run_reports
    from tally.session import fresh_folder
    from tally.sources.lines import LINE_TABLES

    inputs = {r: table_path(data_dir, r) for r in LINE_TABLES}
    return run_reports(spark, inputs, fresh_folder(spark, "reports"), k)


def movie_user_biases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-movie rating offsets of the baseline model."""
    from tally.plans.biases import movie_user_biases as fit
    from tally.session import shared_root

    shared_root(spark)
    return fit(_lines(spark, data_dir, "ratings"))


def rating_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the newest tenth of the ratings from the older ones."""
    from tally.plans.biases import predict_held_out
    from tally.session import shared_root

    shared_root(spark)
    return predict_held_out(_lines(spark, data_dir, "ratings"))


def latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest rating of each movie."""
    return recommendations.latest_ratings(_lines(spark, data_dir, "ratings"))


def similar_movies(spark: SparkSession, data_dir: str, k: int = DEFAULT_K) -> DataFrame:
    """The K movies most often liked by the users who like a movie, for every movie."""
    return recommendations.similar_movies(_lines(spark, data_dir, "ratings"), k)


def recommend_movies(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, similar: int = DEFAULT_K) -> DataFrame:
    """K unrated movies for every user, by votes of the movies the user likes."""
    return recommendations.recommend_movies(
        _lines(spark, data_dir, "movies"), _lines(spark, data_dir, "ratings"), k, similar
    )


def trip_forecast(spark: SparkSession, data_dir: str, first_day: date = FORECAST_FROM) -> DataFrame:
    """Trips per base and day for the four weeks from ``first_day``."""
    return trips.trip_forecast(_lines(spark, data_dir, "trips"), first_day)
