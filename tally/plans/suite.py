"""One entry point that runs the four reports and writes every report folder."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.operators.rank import check_k
from tally.plans.common import labelled_rejects
from tally.plans.genres import genre_report, save_genre_counts
from tally.plans.movies import rank_tagged, save_top_rated_movies
from tally.plans.trips import save_weekday_totals, weekday_report
from tally.plans.videos import category_sums, rank_categories, save_top_rated_categories
from tally.session import fresh_folder
from tally.sources.ingest import ID_NOT_INTEGER, ingest_movies, ingest_ratings, ingest_trips, ingest_videos
from tally.sources.lines import number_lines, read_line_table, read_lines

RELATIONS = ("movies", "ratings", "trips", "videos")
# Inputs of each report, by the source names bad_lines uses.
REPORT_INPUTS = {
    "genre_counts": ["movie_lines"],
    "weekday_totals": ["trip_lines"],
    "top_rated_movies": ["movie_lines", "rating_lines"],
    "top_rated_categories": ["video_lines"],
}


def _validate(inputs: Mapping[str, str], out_root: str, k, input_format: str) -> None:
    check_k(k)
    missing = [r for r in RELATIONS if not inputs.get(r)]
    if missing:
        raise ValueError(f"missing input locations: {', '.join(missing)}")
    if not out_root:
        raise ValueError("missing output root")
    if input_format not in ("parquet", "text"):
        raise ValueError(f"input_format must be 'parquet' or 'text', got {input_format!r}")


def _open(spark: SparkSession, path: str, input_format: str) -> DataFrame:
    if input_format == "parquet":
        return read_line_table(spark, path)
    return number_lines(read_lines(spark, path))


def run_reports(
    spark: SparkSession,
    inputs: Mapping[str, str],
    out_root: str,
    k: int,
    input_format: str = "parquet",
) -> DataFrame:
    """Validate, run the four reports, write them under ``out_root`` and summarize.

    ``inputs`` maps 'movies', 'ratings', 'trips' and 'videos' to their locations. K below
    1, a missing argument or an unreadable input raises before anything is written.
    Each report goes to ``out_root/<report>`` in its text layout and the malformed
    lines to ``out_root/bad_lines`` (Parquet); a rerun replaces them. Returns one row
    per report: ``report, n_rows`` (lines written) and ``n_bad`` (malformed lines of
    its inputs, blank lines excluded).
    """
    _validate(inputs, out_root, k, input_format)
    lines = {r: _open(spark, inputs[r], input_format) for r in RELATIONS}
    for df in lines.values():
        df.schema  # resolves the location now, so an unreadable input fails before any write
    root = out_root.rstrip("/")
    parsed = {
        "movie_lines": ingest_movies(lines["movies"], integer_id=True),
        "rating_lines": ingest_ratings(lines["ratings"]),
        "trip_lines": ingest_trips(lines["trips"]),
        "video_lines": ingest_videos(lines["videos"], with_text=True),
    }
    # The reports and the list of malformed lines share one parse of each input.
    parsed = {name: lines.kept(fresh_folder(spark, name)) for name, lines in parsed.items()}
    movies, ratings, trips, videos = parsed.values()
    save_genre_counts(genre_report(movies).rows, f"{root}/genre_counts")
    save_weekday_totals(weekday_report(trips).rows, f"{root}/weekday_totals")
    # The movie ranking compares ids as text, so an id needn't be an integer there.
    ranked = rank_tagged(movies.rows_despite(ID_NOT_INTEGER), ratings.rows, k)
    save_top_rated_movies(ranked, f"{root}/top_rated_movies")
    save_top_rated_categories(rank_categories(category_sums(videos.rows), k), f"{root}/top_rated_categories")
    labelled_rejects(**parsed).write.mode("overwrite").parquet(f"{root}/bad_lines")
    bad = spark.read.parquet(f"{root}/bad_lines").where(F.col("line") != "")
    rows = []
    for report, sources in REPORT_INPUTS.items():
        written = read_lines(spark, f"{root}/{report}").agg(F.count(F.lit(1)).alias("n_rows"))
        n_bad = bad.where(F.col("source").isin(sources)).agg(F.count(F.lit(1)).alias("n_bad"))
        rows.append(
            written.select(F.lit(report).alias("report"), "n_rows").join(
                n_bad.select(F.lit(report).alias("report"), "n_bad"), "report"
            )
        )
    return reduce(DataFrame.unionByName, rows)
