"""Genre reports over movie lines: strict and loose counts and their reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.aggregate import count_by
from tally.operators.tags import explode_tags
from tally.plans.common import Report, labelled_rejects
from tally.sinks.text import write_key_value, write_tuples
from tally.sources.ingest import Parsed, ingest_movies, ingest_movies_loose
from tally.plans.sql_parts import MOVIES_CTE, is_int32, with_ctes


def genre_counts(movie_lines: DataFrame) -> Report:
    """Strict genre report: list elements per genre over valid lines with an integer id.

    Repeated lines, repeated ids and an element repeated in one list each count again.
    Plan: scan, split, explode, partial count, one shuffle on genre, final count.
    """
    return genre_report(ingest_movies(movie_lines, integer_id=True))


def genre_report(movies: Parsed) -> Report:
    """``genre_counts`` of movie lines that are parsed already, with integer ids."""
    genres = explode_tags(movies.rows.select("genres"), pos=None)
    return Report(count_by(genres, ["genre"]), labelled_rejects(movie_lines=movies))


def save_genre_counts(counts: DataFrame, path: str) -> None:
    """Write 'genre<TAB>n' lines ordered by the genre's bytes, replacing ``path``."""
    write_key_value(counts, ["genre"], ["n"], path, "overwrite", order=[F.col("genre")])


def genre_counts_loose(movie_lines: DataFrame) -> DataFrame:
    """Loose genre report: the last '::' field of every line is its genre list."""
    genres = explode_tags(ingest_movies_loose(movie_lines).select("genres"), pos=None)
    return count_by(genres, ["genre"])


def save_genre_counts_loose(counts: DataFrame, path: str) -> None:
    """Write '(genre,n)' lines in any order; refuse an existing ``path``."""
    write_tuples(counts, ["genre", "n"], path, "errorifexists")


def genre_movie_counts(movie_lines: DataFrame) -> DataFrame:
    """Distinct movies per genre, ids compared as integers ('042' is '42').

    The (genre, id) pairs are deduplicated by a partial aggregation before the shuffle,
    then counted per genre.
    """
    rows = ingest_movies(movie_lines, integer_id=True).rows
    pairs = explode_tags(
        rows.select(F.col("movie_id").try_cast("int").alias("movie_num"), "genres"), pos=None
    )
    distinct_pairs = pairs.select("genre", "movie_num").distinct()
    return count_by(distinct_pairs, ["genre"], out="n_movies")


def dialect_diff_genres(movie_lines: DataFrame) -> DataFrame:
    """Genres whose strict and loose counts differ; a missing side counts 0."""
    strict = genre_counts(movie_lines).rows.withColumnRenamed("n", "n_strict")
    loose = genre_counts_loose(movie_lines).withColumnRenamed("n", "n_loose")
    both = strict.join(loose, "genre", "full_outer").select(
        "genre",
        F.coalesce("n_strict", F.lit(0)).cast("bigint").alias("n_strict"),
        F.coalesce("n_loose", F.lit(0)).cast("bigint").alias("n_loose"),
    )
    return both.where(F.col("n_strict") != F.col("n_loose"))


# DuckDB statement of the strict genre report, for checking genre_counts.
GENRE_COUNTS_SQL = (
    with_ctes(MOVIES_CTE)
    + f"""SELECT genre, count(*) AS n
FROM (SELECT unnest(genres) AS genre FROM movies_v WHERE {is_int32('movie_id')})
GROUP BY genre"""
)

# DuckDB statement of distinct movies per genre, ids compared as integers.
GENRE_MOVIE_COUNTS_SQL = (
    with_ctes(MOVIES_CTE)
    + f"""SELECT genre, count(DISTINCT CAST(movie_id AS INTEGER)) AS n_movies
FROM (SELECT movie_id, unnest(genres) AS genre FROM movies_v WHERE {is_int32('movie_id')})
GROUP BY genre"""
)
