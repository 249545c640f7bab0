"""Lenient month/day/year dates and the report's weekday labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday labels of the trip reports, Sunday first; Thursday is spelled THR.
WEEKDAY_LABELS = ["SUN", "MON", "TUE", "WED", "THR", "FRI", "SAT"]
# Label of the bucket for lines whose date cannot be read.
NO_DATE_LABEL = "0"

# Optional spaces or tabs, then M/D/YYYY with one- or two-digit month and day and a
# four-digit year not followed by another digit; anything after it is ignored.
MDY_PATTERN = r"^[ \t]*([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?![0-9])"


def mdy_parts(c: Column | str) -> Column:
    """Month, day and year texts of a lenient month/day/year text; [''] when it has no date."""
    # One regex evaluation per value: take the whole match, then split it on '/'.
    return F.split(F.trim(F.regexp_extract(c, MDY_PATTERN, 0), F.lit(" \t")), "/")


def date_of_parts(parts: Column | str) -> Column:
    """The date of :func:`mdy_parts`, or null when there is none.

    Out-of-range parts roll over like a lenient calendar: the date is 1 January of the
    year, plus month - 1 months, plus day - 1 days, so '2/30/2015' is 2 March 2015 and
    '13/1/2015' is 1 January 2016.
    """
    month, day, year = (F.try_element_at(parts, F.lit(i)).try_cast("int") for i in (1, 2, 3))
    return F.date_add(F.add_months(F.make_date(year, F.lit(1), F.lit(1)), month - 1), day - 1)


def lenient_mdy_date(c: Column | str) -> Column:
    """Read a month/day/year text leniently (see :func:`date_of_parts`), or null when it has no date."""
    return date_of_parts(mdy_parts(c))


def weekday_number(date: Column) -> Column:
    """0 for Sunday to 6 for Saturday, -1 without a date."""
    return F.coalesce(F.dayofweek(date) - 1, F.lit(-1))


def weekday_label(date: Column) -> Column:
    """SUN..SAT, or the no-date label '0'."""
    labels = F.array(*[F.lit(x) for x in WEEKDAY_LABELS])
    # Guard the null date explicitly rather than relying on a null index.
    return F.when(date.isNull(), F.lit(NO_DATE_LABEL)).otherwise(F.element_at(labels, F.dayofweek(date)))
