"""Ingest jobs: raw line tables in, typed rows and set-aside malformed lines out.

Each job splits the ``line`` column with built-in string functions only and returns a
:class:`Parsed` pair. ``rows`` holds one typed row per valid line; ``rejects`` holds
``line_id, line, reason`` for every malformed line, with ``reason`` naming the first
rule the line failed. Both come from one lazily evaluated projection, so a caller that
only needs one of them never computes the other.

Two dialects exist. The strict dialect drops every empty field after splitting, so a
later field shifts left. The loose dialect keeps leading and inner empty fields and
drops only trailing ones.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.text import (
    field,
    fields_keep_inner,
    fields_nonempty,
    is_decimal,
    is_int32,
    trim_c0,
)

# Reason labels of set-aside lines.
BLANK = "blank line"
FIELD_COUNT = "wrong number of fields"
ID_NOT_INTEGER = "movie id is not an integer"
USER_NOT_INTEGER = "user id is not an integer"
RATING_NOT_INTEGER = "rating is not an integer"
VEHICLES_NOT_INTEGER = "active vehicles is not an integer"
TRIPS_NOT_INTEGER = "trips is not an integer"
RATE_NOT_DECIMAL = "rate is not a decimal number"

MOVIE_DELIMITER = "::"
TRIP_DELIMITER = ","
LIST_DELIMITER = "|"


@dataclass(frozen=True)
class Parsed:
    """Valid typed rows and set-aside malformed lines of one input.

    ``tagged`` is every line with its ``reason`` (null when valid) and its fields, for profiles that
    need valid, blank and malformed counts in one pass.
    """

    rows: DataFrame
    rejects: DataFrame
    tagged: DataFrame
    skips_blank: bool

    def rows_despite(self, reason: str) -> DataFrame:
        """``rows`` and those of the lines that failed only the rule ``reason``, which must be the last one."""
        return self.tagged.where(F.col("reason").isNull() | (F.col("reason") == reason)).select(*self.rows.columns)

    def kept(self, path: str) -> Parsed:
        """The same, written once to the new folder ``path`` and read from there, so that no later step parses.

        Of valid lines only the fields are written: their ``line`` in ``tagged`` is null.
        """
        line = F.when(F.col("reason").isNotNull(), F.col("line"))
        self.tagged.withColumn("line", line).write.parquet(path)
        return _split(self.tagged.sparkSession.read.parquet(path), self.rows.columns, self.skips_blank)


def _split(tagged: DataFrame, row_columns: list[str], skip_blank: bool) -> Parsed:
    rows = tagged.where(F.col("reason").isNull()).select(*row_columns)
    rejects = tagged.where(is_rejected(F.col("reason"), skip_blank)).select("line_id", "line", "reason")
    return Parsed(rows, rejects, tagged, skip_blank)


def is_rejected(reason: Column, skip_blank: bool) -> Column:
    """True for a malformed line; blank lines are skipped, not rejected, when asked."""
    bad = reason.isNotNull()
    if skip_blank:
        bad = bad & (reason != BLANK)
    return bad


def _split_once(lines: DataFrame, fields: Column) -> DataFrame:
    """Lines with their field array ``_f``, split exactly once per line.

    The array comes out of a one-element generator. Filters on the fields cannot be
    pushed below a generator, so the optimizer cannot inline the split into every
    check and output column (which would split each line many times).
    """
    return lines.select("line_id", "line", F.explode(F.array(fields)).alias("_f"))


def _reason(*rules: tuple[Column, str]) -> Column:
    """First failed rule wins; null when every rule passes."""
    out = None
    for failed, label in rules:
        out = F.when(failed, F.lit(label)) if out is None else out.when(failed, F.lit(label))
    return out


def genre_list(genre_field: Column) -> Column:
    """Strict genre list: split on '|' and drop empty elements; nothing is trimmed."""
    return fields_nonempty(genre_field, LIST_DELIMITER)


def ingest_movies(lines: DataFrame, integer_id: bool = False) -> Parsed:
    """Strict movie lines ``movie_id::title::genre|genre|...`` to typed rows.

    Blank lines are skipped (neither valid nor malformed). A line is valid when exactly
    three non-empty '::' fields remain. ``movie_id`` is field 1 trimmed of U+0000 to
    U+0020, ``title`` field 2 as is, ``genres`` field 3 split on '|' without empty
    elements. With ``integer_id`` the id must also be a 32-bit integer, as the genre
    report requires.
    """
    f = fields_nonempty(F.col("line"), MOVIE_DELIMITER)
    parsed = _split_once(lines, f)
    parts = F.col("_f")
    movie_id = trim_c0(field(parts, 1))
    rules = [(F.col("line") == "", BLANK), (F.size(parts) != 3, FIELD_COUNT)]
    if integer_id:
        rules.append((~is_int32(movie_id), ID_NOT_INTEGER))
    tagged = parsed.select(
        "line_id",
        "line",
        _reason(*rules).alias("reason"),
        movie_id.alias("movie_id"),
        field(parts, 2).alias("title"),
        genre_list(field(parts, 3)).alias("genres"),
    )
    return _split(tagged, ["line_id", "movie_id", "title", "genres"], skip_blank=True)


def loose_genre_list(line: Column) -> Column:
    """Loose genre list of a movie line; every line gives a list.

    The genre field is the last '::' field after dropping trailing empty fields, or ''
    when none remains. It is split on '|' keeping leading and inner empty elements and
    dropping trailing ones; a field of only pipes gives [] and an empty field [''].
    """
    parts = fields_keep_inner(line, MOVIE_DELIMITER)
    genre_field = F.coalesce(field(parts, -1), F.lit(""))
    return F.when(genre_field == "", F.array(F.lit(""))).otherwise(
        fields_keep_inner(genre_field, LIST_DELIMITER)
    )


def ingest_movies_loose(lines: DataFrame) -> DataFrame:
    """Loose movie lines to ``line_id, genres``; no line is rejected."""
    return lines.select("line_id", loose_genre_list(F.col("line")).alias("genres"))


def ingest_ratings(lines: DataFrame, with_timestamp: bool = False) -> Parsed:
    """Rating lines ``user_id::movie_id::rating::timestamp`` to typed rows.

    Blank lines are skipped. Valid: exactly four non-empty '::' fields, and fields 1 and
    3, trimmed of U+0000 to U+0020, are 32-bit integers. ``movie_id`` is field 2 trimmed
    and kept as text, so '0123' differs from '123'. Field 4 must be present; it is
    returned unchecked as ``timestamp_text`` only with ``with_timestamp``.
    """
    f = fields_nonempty(F.col("line"), MOVIE_DELIMITER)
    parsed = _split_once(lines, f)
    parts = F.col("_f")
    user_id = trim_c0(field(parts, 1))
    rating = trim_c0(field(parts, 3))
    tagged = parsed.select(
        "line_id",
        "line",
        _reason(
            (F.col("line") == "", BLANK),
            (F.size(parts) != 4, FIELD_COUNT),
            (~is_int32(user_id), USER_NOT_INTEGER),
            (~is_int32(rating), RATING_NOT_INTEGER),
        ).alias("reason"),
        user_id.try_cast("int").alias("user_id"),
        trim_c0(field(parts, 2)).alias("movie_id"),
        rating.try_cast("int").alias("rating"),
        trim_c0(field(parts, 4)).alias("timestamp_text"),
    )
    columns = ["line_id", "user_id", "movie_id", "rating"]
    if with_timestamp:
        columns.append("timestamp_text")
    return _split(tagged, columns, skip_blank=True)


def _trips(lines: DataFrame, parts_expr: Column, strict: bool) -> Parsed:
    parsed = _split_once(lines, parts_expr)
    parts = F.col("_f")
    vehicles = trim_c0(field(parts, 3))
    trips = trim_c0(field(parts, 4))
    count_bad = (F.size(parts) != 4) if strict else (F.size(parts) < 4)
    tagged = parsed.select(
        "line_id",
        "line",
        _reason(
            (F.col("line") == "", BLANK),
            (count_bad, FIELD_COUNT),
            (~is_int32(vehicles), VEHICLES_NOT_INTEGER),
            (~is_int32(trips), TRIPS_NOT_INTEGER),
        ).alias("reason"),
        field(parts, 1).alias("base"),
        field(parts, 2).alias("date_text"),
        vehicles.try_cast("int").alias("active_vehicles"),
        trips.try_cast("int").alias("trips"),
    )
    return _split(
        tagged,
        ["line_id", "base", "date_text", "active_vehicles", "trips"],
        skip_blank=strict,
    )


def ingest_trips(lines: DataFrame) -> Parsed:
    """Strict trip lines ``base,date,active_vehicles,trips`` to typed rows.

    Blank lines are skipped. Valid: exactly four non-empty ',' fields, and fields 3 and
    4, trimmed of U+0000 to U+0020, are 32-bit integers. ``base`` and ``date_text`` are
    kept as they are. The input order is vehicles, then trips.
    """
    return _trips(lines, fields_nonempty(F.col("line"), TRIP_DELIMITER), strict=True)


def ingest_trips_loose(lines: DataFrame) -> Parsed:
    """Loose trip lines: inner empty fields are kept, fields after the 4th ignored.

    Valid: at least four fields remain after dropping trailing empty ones, and fields 3
    and 4 trimmed are 32-bit integers. Blank lines and the header are malformed.
    """
    return _trips(lines, fields_keep_inner(F.col("line"), TRIP_DELIMITER), strict=False)


def ingest_videos(lines: DataFrame, with_text: bool = False) -> Parsed:
    """Variable-width video lines to ``line_id, category, rate``.

    Split on '|' and drop empty fields. Valid: 4 to 10 fields remain and the last one,
    trimmed, is a decimal number. ``category`` is the 4th remaining field trimmed of
    U+0000 to U+0020 (case and inner spaces kept); ``rate`` is the last field as a
    double, and ``rate_text``, only with ``with_text``, as it is written. Blank lines are malformed.
    """
    f = fields_nonempty(F.col("line"), LIST_DELIMITER)
    parsed = _split_once(lines, f)
    parts = F.col("_f")
    n = F.size(parts)
    rate = trim_c0(field(parts, -1))
    tagged = parsed.select(
        "line_id",
        "line",
        _reason(
            (F.col("line") == "", BLANK),
            ((n < 4) | (n > 10), FIELD_COUNT),
            (~is_decimal(rate), RATE_NOT_DECIMAL),
        ).alias("reason"),
        trim_c0(field(parts, 4)).alias("category"),
        rate.try_cast("double").alias("rate"),
        rate.alias("rate_text"),
    )
    columns = ["line_id", "category", "rate"]
    if with_text:
        columns.append("rate_text")
    return _split(tagged, columns, skip_blank=False)
