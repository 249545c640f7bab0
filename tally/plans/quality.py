"""Data-quality reports over all four inputs: malformed lines and input profiles."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.plans.common import labelled_rejects
from tally.plans.sql_parts import MOVIES_CTE, RATINGS_CTE, TRIPS_CTE, VIDEOS_CTE, with_ctes
from tally.sources.ingest import (
    Parsed,
    ingest_movies,
    ingest_ratings,
    ingest_trips,
    ingest_videos,
    is_rejected,
)


def _strict_inputs(movie_lines, rating_lines, trip_lines, video_lines, integer_movie_id: bool) -> dict[str, Parsed]:
    return {
        "movie_lines": ingest_movies(movie_lines, integer_id=integer_movie_id),
        "rating_lines": ingest_ratings(rating_lines),
        "trip_lines": ingest_trips(trip_lines),
        "video_lines": ingest_videos(video_lines),
    }


def bad_lines(movie_lines: DataFrame, rating_lines: DataFrame, trip_lines: DataFrame, video_lines: DataFrame) -> DataFrame:
    """Every line the strict reports cannot use, with the first rule it failed.

    Movie lines whose id is not an integer are included (the genre report cannot use
    them). Blank movie, rating and trip lines are skipped; blank video lines are listed.
    """
    return labelled_rejects(**_strict_inputs(movie_lines, rating_lines, trip_lines, video_lines, True))


def input_profile(movie_lines: DataFrame, rating_lines: DataFrame, trip_lines: DataFrame, video_lines: DataFrame) -> DataFrame:
    """Per input: lines, blank, valid, malformed and repeated lines, in one pass each.

    A repeated line equals the line of a row with a smaller line_id: all but one of each. Lines are told apart by
    their 128-bit digests, so what is shuffled doesn't grow with their length, and equal lines are counted
    before the shuffle.
    """
    reason = F.col("reason")
    total = lambda value: F.coalesce(F.sum(value), F.lit(0))
    profiles = []
    for source, p in _strict_inputs(movie_lines, rating_lines, trip_lines, video_lines, False).items():
        kinds = {"blank": F.col("line") == "", "valid": reason.isNull(), "malformed": is_rejected(reason, p.skips_blank)}
        digest = F.unhex(F.md5(F.col("line").cast("binary"))).alias("digest")
        lines = p.tagged.select(digest, *[F.coalesce(test, F.lit(False)).cast("int").alias(kind) for kind, test in kinds.items()])
        distinct = lines.groupBy("digest", *kinds).agg(F.count(F.lit(1)).alias("n"))
        counts = [total(F.col("n") * F.col(kind)).alias(f"n_{kind}") for kind in kinds]
        profile = distinct.agg(total("n").alias("n_lines"), *counts, total(F.col("n") - 1).alias("n_repeated"))
        profiles.append(profile.select(F.lit(source).alias("source"), "*"))
    return reduce(DataFrame.unionByName, profiles)


def _profile_sql(source: str, valid_view: str, blank_is_malformed: bool) -> str:
    malformed = "n_lines - n_valid" if blank_is_malformed else "n_lines - n_blank - n_valid"
    return f"""SELECT '{source}' AS source, n_lines, n_blank, n_valid, {malformed} AS n_malformed, n_repeated FROM (
  SELECT count(*) AS n_lines, count(*) FILTER (WHERE line = '') AS n_blank,
         (SELECT count(*) FROM {valid_view}) AS n_valid, count(*) - count(DISTINCT line) AS n_repeated
  FROM {source})"""


# DuckDB statement of the input profile of the four line tables.
INPUT_PROFILE_SQL = with_ctes(MOVIES_CTE, RATINGS_CTE, TRIPS_CTE, VIDEOS_CTE) + "\nUNION ALL\n".join(
    [
        _profile_sql("movie_lines", "movies_v", False),
        _profile_sql("rating_lines", "ratings_v", False),
        _profile_sql("trip_lines", "trips_v", False),
        _profile_sql("video_lines", "videos_v", True),
    ]
)
