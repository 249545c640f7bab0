"""The top-K movie report of one folder of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.operators.rank import check_k
from tally.plans.movies import DEFAULT_TAG, save_top_rated_movies, top_rated_movies
from tally.sources.lines import read_lines, read_movie_dir


def movie_folder_report(spark: SparkSession, in_dir: str, out_dir: str, k: int, tag: str = DEFAULT_TAG) -> DataFrame:
    """Rank the tagged movies of ``movies.dat`` by the ratings of ``ratings.dat``, both in ``in_dir``.

    Writes ``out_dir/report`` (title, tab, mean rating; ascending) and ``out_dir/bad_lines``
    (Parquet), replacing earlier ones, and returns the report's lines read back. Other files of
    the folder aren't read.
    """
    check_k(k)
    report = top_rated_movies(*read_movie_dir(spark, in_dir), k, tag)
    save_top_rated_movies(report.rows, f"{out_dir}/report")
    report.rejects.write.mode("overwrite").parquet(f"{out_dir}/bad_lines")
    return read_lines(spark, f"{out_dir}/report")
