"""Date and weekday of a month/day/year text column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.dates import date_of_parts, mdy_parts, weekday_label, weekday_number


def with_date(df: DataFrame, date_col: str = "date_text", out: str = "day") -> DataFrame:
    """Add the date of a lenient month/day/year text, null when it has none.

    The text is read once for each row, however often later steps use the date: the optimizer
    can't copy what comes out of a one-element generator into filters and other columns.
    """
    parts = df.select("*", F.explode(F.array(mdy_parts(date_col))).alias("_parts"))
    return parts.select("*", F.explode(F.array(date_of_parts("_parts"))).alias(out)).drop("_parts")


def with_weekday(df: DataFrame, date_col: str = "date_text", num: str = "weekday_num", label: str = "weekday") -> DataFrame:
    """Add the weekday number (0 Sunday .. 6 Saturday, -1 without date) and its label."""
    return with_date(df, date_col, "_date").withColumn(num, weekday_number(F.col("_date")).cast("int")).withColumn(
        label, weekday_label(F.col("_date"))
    ).drop("_date")
