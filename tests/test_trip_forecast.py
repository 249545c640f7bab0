"""The forecast beats repeating the last week, and later lines don't change it."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tally.functions.dates import lenient_mdy_date
from tally.plans.trips import trip_forecast
from tally.sources.ingest import ingest_trips
from tests.conftest import data_root, lines_df

START = date(2015, 6, 1)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_beats_last_week(spark, folder):
    lines = spark.read.parquet(f"{data_root()}/{folder}/trip_lines.parquet")
    rows = ingest_trips(lines).rows.select("base", lenient_mdy_date("date_text").alias("day"), "trips")
    actual = {(r[0], r[1]): r[2] for r in rows.groupBy("base", "day").agg(F.sum("trips")).collect()}
    forecast = trip_forecast(lines, START).collect()
    bases = {base for base, day in actual if day and day < START}
    assert {(r["base"], r["day"]) for r in forecast} == {(b, START + timedelta(i)) for b in bases for i in range(28)}
    assert len(forecast) == 28 * len(bases)

    error = naive = 0.0
    for r in forecast:
        true = actual.get((r["base"], r["day"]), 0)
        last_week = START - timedelta(7) + timedelta((r["day"] - START).days % 7)
        error += (r["trips_forecast"] - true) ** 2
        naive += (actual.get((r["base"], last_week), 0) - true) ** 2
    assert (error / naive) ** 0.5 <= 0.9


def test_weekday_means_of_small_lines(spark):
    # Mondays before the first day, the latest last; made up for the test.
    mondays = [START - timedelta(7 * w) for w in range(8, 0, -1)]
    past = [f"A,{d.month}/{d.day}/{d.year},1,{n}" for d, n in zip(mondays, [10, 10, 20, 20, 30, 30, 0, 2_000_000_000])]
    past += ["B,5/26/2015,1,60", "old,1/1/0015,1,5", "undated,n/a,1,5"]
    later = ["A,6/1/2015,1,999", "new,6/2/2015,1,7"]
    expected = {("A", i): 20.0 if i % 7 == 0 else 0.0 for i in range(28)} | {(b, i): 0.0 for b in ("B", "old") for i in range(28)}
    for lines in (past, past + later):
        rows = trip_forecast(lines_df(spark, lines), START).collect()
        assert {(r["base"], (r["day"] - START).days): r["trips_forecast"] for r in rows} == expected
    assert trip_forecast(lines_df(spark, later), START).count() == 0
