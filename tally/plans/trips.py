"""Trip reports: totals per dispatch base and weekday, and related profiles."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.functions.dates import NO_DATE_LABEL, WEEKDAY_LABELS, lenient_mdy_date
from tally.operators.aggregate import sum_by
from tally.operators.arrival import with_prior_max
from tally.operators.calendar import with_weekday
from tally.operators.rank import report_positions, top_k
from tally.operators.validate import require_valid
from tally.plans.common import Report, labelled_rejects
from tally.sinks.text import write_key_value, write_tuples
from tally.sources.ingest import BLANK, Parsed, ingest_trips, ingest_trips_loose
from tally.plans.sql_parts import DATED_TRIPS_CTE, TRIPS_CTE, with_ctes

MEASURES = {"trips": "trips", "active_vehicles": "active_vehicles"}
# Weekday labels in report order: the no-date bucket first, then Sunday to Saturday.
WEEKDAY_ORDER = [NO_DATE_LABEL, *WEEKDAY_LABELS]


def weekday_rank(label: Column) -> Column:
    """Position of a weekday label in report order (1 for the no-date bucket)."""
    return F.array_position(F.array(*[F.lit(x) for x in WEEKDAY_ORDER]), label)


def report_order() -> list[Column]:
    """Base followed by ',' as UTF-8 bytes, then weekday from '0' to SAT."""
    return [F.concat(F.col("base"), F.lit(",")), weekday_rank(F.col("weekday"))]


def _totals(parsed: Parsed) -> DataFrame:
    labelled = with_weekday(parsed.rows.select("base", "date_text", "trips", "active_vehicles"))
    return sum_by(labelled, ["base", "weekday"], MEASURES)


def weekday_totals(trip_lines: DataFrame) -> Report:
    """Strict report: 64-bit trip and vehicle sums per (base, weekday) of valid lines.

    Plan: scan, split and date parse in one stage, partial sums, one shuffle on
    (base, weekday), final sums. Summing parts of the lines and adding gives the same.
    """
    return weekday_report(ingest_trips(trip_lines))


def weekday_report(trips: Parsed) -> Report:
    """``weekday_totals`` of trip lines that are parsed already."""
    return Report(_totals(trips), labelled_rejects(trip_lines=trips))


def save_weekday_totals(totals: DataFrame, path: str) -> None:
    """Write 'base,weekday<TAB>trips,active_vehicles' lines in report order, replacing ``path``."""
    write_key_value(
        totals, ["base", "weekday"], ["trips", "active_vehicles"], path, "overwrite", order=report_order()
    )


def weekday_totals_loose(trip_lines: DataFrame) -> Report:
    """Loose report: inner empty fields kept, fields after the 4th ignored."""
    trips = ingest_trips_loose(trip_lines)
    return Report(_totals(trips), labelled_rejects(trip_lines=trips))


def save_weekday_totals_loose(totals: DataFrame, path: str) -> None:
    """Write '(base,weekday,trips,active_vehicles)' lines in any order; refuse an existing ``path``."""
    write_tuples(totals, ["base", "weekday", "trips", "active_vehicles"], path, "errorifexists")


def trip_forecast(trip_lines: DataFrame, first_day: date, days: int = 28, weeks: int = 8) -> DataFrame:
    """Expected trips of every base on each of the ``days`` from ``first_day``: base, day, trips_forecast.

    Each weekday gets the base's mean over that weekday in the last ``weeks`` weeks, days without a line
    counting as 0 and the highest and lowest week left out, so one stray line can't move it.
    Only lines dated before ``first_day`` are used. Bases without trips in those weeks are forecast at 0.
    """
    if weeks < 3:
        raise ValueError(f"weeks must be at least 3, got {weeks}")
    start = F.lit(first_day)
    dated = ingest_trips(trip_lines).rows.select("base", lenient_mdy_date("date_text").alias("date"), "trips")
    past = dated.where(F.col("date") < start)
    daily = past.groupBy("base", "date").agg(F.sum("trips").alias("trips"))
    # Days to the same weekday in the week of first_day; null for days before the last weeks.
    weekday = F.when(F.col("date") >= F.date_sub(start, 7 * weeks), F.pmod(F.datediff("date", start), F.lit(7)))
    some_missing = F.when(F.count(F.lit(1)) < weeks, 0)
    middle = F.sum("trips") - F.greatest(F.max("trips"), some_missing) - F.least(F.min("trips"), some_missing)
    usual = daily.groupBy("base", weekday.alias("weekday")).agg((middle / (weeks - 2)).alias("usual"))
    per_base = usual.groupBy("base").agg(
        F.map_from_entries(F.collect_list(F.when(F.col("weekday").isNotNull(), F.struct("weekday", "usual")))).alias("usual")
    )
    ahead = per_base.select("base", "usual", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("ahead"))
    forecast = F.coalesce(F.try_element_at("usual", F.col("ahead") % 7), F.lit(0.0))
    return ahead.select("base", F.date_add(start, F.col("ahead")).alias("day"), forecast.alias("trips_forecast"))


def ingest_trips_or_fail(trip_lines: DataFrame) -> DataFrame:
    """Strict trip ingest that stops the job on the first malformed line.

    Blank lines are skipped as usual. The error names the line id and the failed rule.
    The check runs on every line before any later filter can drop it.
    """
    trips = ingest_trips(trip_lines)
    reason = F.col("reason")
    message = F.concat(F.lit("malformed trip line "), F.col("line_id").cast("string"), F.lit(": "), reason)
    checked = require_valid(trips.tagged, reason.isNull() | (reason == BLANK), message)
    return checked.where(reason.isNull()).select(*trips.rows.columns)


def weekday_report_positions(totals: DataFrame) -> DataFrame:
    """Each weekday_totals row with its 1-based position in the written report order."""
    return report_positions(totals, report_order(), "pos").select("base", "weekday", "pos")


def weekday_totals_all_bases(totals: DataFrame) -> DataFrame:
    """Fleet-wide weekly profile: sums over all bases and the number of bases per weekday."""
    return totals.groupBy("weekday").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        F.sum("active_vehicles").cast("bigint").alias("active_vehicles"),
        F.count(F.lit(1)).alias("n_bases"),
    )


def top_bases_by_trips(trip_lines: DataFrame, k: int) -> DataFrame:
    """The K bases with the most trips (ties to the smaller base text)."""
    per_base = sum_by(ingest_trips(trip_lines).rows, ["base"], MEASURES)
    return top_k(per_base, "trips", k, "base").select("base", "trips", "active_vehicles", "rank")


def bad_trip_dates(trip_lines: DataFrame) -> DataFrame:
    """Per base, the valid lines whose date cannot be read (weekday '0')."""
    labelled = with_weekday(ingest_trips(trip_lines).rows)
    undated = labelled.where(F.col("weekday_num") == -1)
    return undated.groupBy("base").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.col("trips").cast("bigint")).alias("trips"),
        F.min("date_text").alias("example"),
    )


def dialect_diff_weekday_totals(trip_lines: DataFrame) -> DataFrame:
    """(base, weekday) cells whose strict and loose sums differ; a missing cell counts 0."""
    strict = weekday_totals(trip_lines).rows.select(
        "base", "weekday", F.col("trips").alias("trips_strict"), F.col("active_vehicles").alias("vehicles_strict")
    )
    loose = weekday_totals_loose(trip_lines).rows.select(
        "base", "weekday", F.col("trips").alias("trips_loose"), F.col("active_vehicles").alias("vehicles_loose")
    )
    both = strict.join(loose, ["base", "weekday"], "full_outer")
    zero = F.lit(0).cast("bigint")
    out = both.select(
        "base",
        "weekday",
        F.coalesce("trips_strict", zero).alias("trips_strict"),
        F.coalesce("trips_loose", zero).alias("trips_loose"),
        F.coalesce("vehicles_strict", zero).alias("vehicles_strict"),
        F.coalesce("vehicles_loose", zero).alias("vehicles_loose"),
    )
    return out.where(
        (F.col("trips_strict") != F.col("trips_loose")) | (F.col("vehicles_strict") != F.col("vehicles_loose"))
    )


def late_trip_lines(trip_lines: DataFrame) -> DataFrame:
    """Per base, lines whose date is earlier than the latest date of any earlier line.

    A line's lag is that difference in days. The latest earlier date is a running max
    in line_id order, computed chunk by chunk (see ``with_prior_max``).
    """
    rows = ingest_trips(trip_lines).rows.withColumn("date", lenient_mdy_date(F.col("date_text")))
    dated = rows.where(F.col("date").isNotNull()).select("line_id", "base", "trips", "date")
    with_prior = with_prior_max(dated, "line_id", "date", "prior_date")
    late = with_prior.where(F.col("date") < F.col("prior_date")).withColumn(
        "lag", F.datediff("prior_date", "date")
    )
    return late.groupBy("base").agg(
        F.count(F.lit(1)).alias("n_late"),
        F.max("lag").cast("int").alias("max_lag_days"),
        F.sum(F.col("trips").cast("bigint")).alias("trips_late"),
    )


def approx_weekday_totals(trip_lines: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Estimate trips and vehicles per (base, weekday) from a Bernoulli sample of lines.

    Each sampled line stands for 1 / fraction lines (Horvitz-Thompson). ``trips_se``
    is the estimated standard error of ``trips_est``: sqrt((1 - f) * sum(x^2)) / f over
    the sampled trips x. Cells with no sampled line are absent.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be in (0, 1], got {fraction}")
    rows = ingest_trips(trip_lines.sample(withReplacement=False, fraction=fraction, seed=seed)).rows
    labelled = with_weekday(rows)
    f = F.lit(float(fraction))
    return labelled.groupBy("base", "weekday").agg(
        F.count(F.lit(1)).alias("n_sampled"),
        (F.sum(F.col("trips").cast("double")) / f).alias("trips_est"),
        (F.sqrt((F.lit(1.0) - f) * F.sum(F.col("trips").cast("double") ** 2)) / f).alias("trips_se"),
        (F.sum(F.col("active_vehicles").cast("double")) / f).alias("active_vehicles_est"),
    )


_WEEKDAY = with_ctes(TRIPS_CTE, DATED_TRIPS_CTE)

# DuckDB statement of the strict weekday report, for checking weekday_totals.
WEEKDAY_TOTALS_SQL = (
    _WEEKDAY
    + """SELECT base, weekday, CAST(sum(trips) AS BIGINT) AS trips,
       CAST(sum(active_vehicles) AS BIGINT) AS active_vehicles
FROM weekday_v GROUP BY base, weekday"""
)

# DuckDB statement of the ingested trip rows.
INGEST_TRIPS_SQL = with_ctes(TRIPS_CTE) + "SELECT line_id, base, date_text, active_vehicles, trips FROM trips_v"

# DuckDB statement of the weekday of every valid trip line.
WITH_WEEKDAY_SQL = _WEEKDAY + "SELECT line_id, weekday_num, weekday FROM weekday_v"

# DuckDB statement of sums per (base, date text).
SUM_BY_SQL = (
    with_ctes(TRIPS_CTE)
    + """SELECT base, date_text, CAST(sum(trips) AS BIGINT) AS trips,
       CAST(sum(active_vehicles) AS BIGINT) AS active_vehicles
FROM trips_v GROUP BY base, date_text"""
)

# DuckDB statement of each weekday report row's position in report order.
ORDER_BY_KEY_SQL = (
    _WEEKDAY
    + """SELECT base, weekday, row_number() OVER (ORDER BY base || ',', min(weekday_num)) AS pos
FROM weekday_v GROUP BY base, weekday"""
)

# DuckDB statement of the fleet-wide weekday profile.
WEEKDAY_TOTALS_ALL_BASES_SQL = (
    _WEEKDAY
    + """SELECT weekday, CAST(sum(trips) AS BIGINT) AS trips,
       CAST(sum(active_vehicles) AS BIGINT) AS active_vehicles, count(DISTINCT base) AS n_bases
FROM weekday_v GROUP BY weekday"""
)

# DuckDB statement of the ten bases with the most trips.
TOP_BASES_BY_TRIPS_SQL = (
    with_ctes(TRIPS_CTE)
    + """SELECT base, trips, active_vehicles, CAST(rank AS INTEGER) AS rank FROM (
  SELECT base, CAST(sum(trips) AS BIGINT) AS trips, CAST(sum(active_vehicles) AS BIGINT) AS active_vehicles,
         row_number() OVER (ORDER BY sum(trips) DESC, base) AS rank
  FROM trips_v GROUP BY base) WHERE rank <= 10"""
)

# DuckDB statement of undated valid trip lines per base.
BAD_TRIP_DATES_SQL = (
    _WEEKDAY
    + """SELECT base, count(*) AS n_lines, CAST(sum(trips) AS BIGINT) AS trips, min(date_text) AS example
FROM weekday_v WHERE weekday_num = -1 GROUP BY base"""
)

# DuckDB statement of late trip lines per base, with a running max over line order.
LATE_TRIP_LINES_SQL = (
    _WEEKDAY
    + """SELECT base, count(*) AS n_late, CAST(max(datediff('day', d, prior)) AS INTEGER) AS max_lag_days,
       CAST(sum(trips) AS BIGINT) AS trips_late
FROM (SELECT base, trips, d, max(d) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM weekday_v WHERE d IS NOT NULL)
WHERE d < prior GROUP BY base"""
)
