"""DuckDB SQL that restates the ingest rules, for checking the Spark jobs.

The fragments below are common table expressions over the raw line tables (registered
as views named ``movie_lines``, ``rating_lines``, ``trip_lines``, ``video_lines``).
They parse the lines with DuckDB's own string functions, independently of the Spark
code, and the report SQL next to each plan builds on them.
"""

from __future__ import annotations


def trim_c0(x: str) -> str:
    """Strip U+0000..U+0020 from both ends."""
    return f"regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"


def is_int32(x: str) -> str:
    return f"(regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS INTEGER) IS NOT NULL)"


def is_decimal(x: str) -> str:
    return f"regexp_full_match({x}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')"


def half_up(total: str, count: str, places: int) -> str:
    """Exact half-up text of total / count for integer or DECIMAL(*,10) totals."""
    scale = 10**places
    units = f"CAST(round(abs({total}) * 10000000000) AS HUGEINT)"
    q = f"(({units} * {2 * scale} + CAST({count} AS HUGEINT) * 10000000000) // (CAST({count} AS HUGEINT) * 20000000000))"
    return (
        f"(CASE WHEN {total} < 0 THEN '-' ELSE '' END || CAST({q} // {scale} AS VARCHAR) || '.' || "
        f"lpad(CAST({q} % {scale} AS VARCHAR), {places}, '0'))"
    )


MOVIES_CTE = f"""movies_v AS (
  SELECT line_id, {trim_c0('f[1]')} AS movie_id, f[2] AS title,
         list_filter(string_split(f[3], '|'), lambda x: x <> '') AS genres
  FROM (SELECT line_id, list_filter(string_split(line, '::'), lambda x: x <> '') AS f
        FROM movie_lines WHERE line <> '')
  WHERE len(f) = 3
)"""

RATINGS_CTE = f"""ratings_v AS (
  SELECT line_id, CAST({trim_c0('f[1]')} AS INTEGER) AS user_id, {trim_c0('f[2]')} AS movie_id,
         CAST({trim_c0('f[3]')} AS INTEGER) AS rating, {trim_c0('f[4]')} AS ts_text
  FROM (SELECT line_id, list_filter(string_split(line, '::'), lambda x: x <> '') AS f
        FROM rating_lines WHERE line <> '')
  WHERE len(f) = 4 AND {is_int32(trim_c0('f[1]'))} AND {is_int32(trim_c0('f[3]'))}
)"""

TRIPS_CTE = f"""trips_v AS (
  SELECT line_id, f[1] AS base, f[2] AS date_text,
         CAST({trim_c0('f[3]')} AS INTEGER) AS active_vehicles, CAST({trim_c0('f[4]')} AS INTEGER) AS trips
  FROM (SELECT line_id, list_filter(string_split(line, ','), lambda x: x <> '') AS f
        FROM trip_lines WHERE line <> '')
  WHERE len(f) = 4 AND {is_int32(trim_c0('f[3]'))} AND {is_int32(trim_c0('f[4]'))}
)"""

# Weekday of a lenient M/D/YYYY text: 1 January of the year plus M-1 months plus D-1 days.
_MDY = "'^[ \\t]*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})([^0-9]|$)'"
DATED_TRIPS_CTE = f"""dated_v AS (
  SELECT *, CASE WHEN regexp_matches(date_text, {_MDY}) THEN
           make_date(CAST(regexp_extract(date_text, {_MDY}, 3) AS INTEGER), 1, 1)
           + to_months(CAST(regexp_extract(date_text, {_MDY}, 1) AS INTEGER) - 1)
           + to_days(CAST(regexp_extract(date_text, {_MDY}, 2) AS INTEGER) - 1) END AS d
  FROM trips_v
), weekday_v AS (
  SELECT *, coalesce(CAST(dayofweek(d) AS INTEGER), -1) AS weekday_num,
         CASE WHEN d IS NULL THEN '0' ELSE ['SUN','MON','TUE','WED','THR','FRI','SAT'][dayofweek(d) + 1] END AS weekday
  FROM dated_v
)"""

VIDEOS_CTE = f"""videos_v AS (
  SELECT line_id, {trim_c0('f[4]')} AS category, CAST({trim_c0('f[len(f)]')} AS DOUBLE) AS rate,
         CAST({trim_c0('f[len(f)]')} AS DECIMAL(28,10)) AS rate_exact
  FROM (SELECT line_id, list_filter(string_split(line, '|'), lambda x: x <> '') AS f FROM video_lines)
  WHERE len(f) BETWEEN 4 AND 10 AND {is_decimal(trim_c0('f[len(f)]'))}
)"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"
