"""Scans: line tables stored as Parquet, and plain text files or folders.

A line table has two columns, ``line_id bigint`` (position of the line in its input,
unique; ascending is file order) and ``line string`` (the line without its newline).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# File names of the four inputs inside a data folder.
LINE_TABLES = {
    "movies": "movie_lines.parquet",
    "ratings": "rating_lines.parquet",
    "trips": "trip_lines.parquet",
    "videos": "video_lines.parquet",
}

LINE_SCHEMA = "line_id bigint, line string"


def table_path(data_dir: str, relation: str) -> str:
    """Path of one of the four line tables inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{LINE_TABLES[relation]}"


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Scan a Parquet line table; only ``line_id`` and ``line`` are read."""
    return spark.read.parquet(path).select(
        F.col("line_id").cast("bigint").alias("line_id"), F.col("line").cast("string").alias("line")
    )


def read_lines(spark: SparkSession, path: str, file_name: str | None = None) -> DataFrame:
    """Scan a text file or a folder of text files into one row per line.

    Lines end at '\\n' only, so a '\\r' before it stays part of the line; a last line
    without '\\n' is still read. Bytes that are not valid UTF-8 become U+FFFD.
    ``file_name`` restricts a folder scan to files of exactly that name.
    """
    reader = spark.read.option("lineSep", "\n")
    if file_name is not None:
        reader = reader.option("pathGlobFilter", _glob_literal(file_name))
    return reader.text(path).select(F.make_valid_utf8("value").alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """Give each scanned line a unique ``line_id`` that ascends in file order.

    Ids are unique and increasing within a file split and across splits, but not dense.
    """
    return lines.select(F.monotonically_increasing_id().alias("line_id"), "line")


def read_movie_dir(spark: SparkSession, path: str):
    """Read the movie and rating relations of one folder by exact file name.

    Lines of ``movies.dat`` and ``ratings.dat`` are returned as two numbered line
    DataFrames; any other file in the folder is ignored.
    """
    movies = number_lines(read_lines(spark, path, "movies.dat"))
    ratings = number_lines(read_lines(spark, path, "ratings.dat"))
    return movies, ratings


def _glob_literal(name: str) -> str:
    """Escape glob metacharacters so the filter matches the name exactly."""
    out = []
    for ch in name:
        out.append("\\" + ch if ch in "*?[]{}\\" else ch)
    return "".join(out)
