"""Reports on values at the edge of what they can hold; all lines are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from tally.operators.rank import report_positions
from tally.plans import genres, movies, quality, trips, videos
from tally.plans.folder_report import movie_folder_report
from tally.plans.suite import run_reports
from tally.sources.ingest import ID_NOT_INTEGER, ingest_movies
from tally.streaming import incremental
from tests.conftest import lines_df


@pytest.fixture()
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield
    spark.conf.set("spark.sql.session.timeZone", before)


VIDEO_LINES = ["a|u|1|Big|1|1|1e25", "a|u|1|Endless|1|1|9999e999999", "a|u|1|Endless|1|1|1"]
VIDEO_LINES += ["a|u|1|Fine|1|1|0.123456789012", "a|u|1|Fine|1|1|4", "a|u|1|Low|1|1|1"]
RANKED = ["Endless", "Big", "Fine"]


def test_large_rates_neither_stop_nor_skew_the_ranking(spark, scratch):
    lines = lines_df(spark, VIDEO_LINES)
    rows = videos.top_rated_categories(lines, 3).rows.orderBy("rank").collect()
    assert [r.category for r in rows] == RANKED
    assert [r.avg_rating for r in rows] == ["Infinity", "1" + "0" * 25 + ".0000", "2.0617"]
    lines.write.parquet(f"{scratch}/in")
    incremental.top_rated_categories_stream(spark, f"{scratch}/in", f"{scratch}/state", 3).awaitTermination()
    streamed = incremental.current_ranking(spark, f"{scratch}/state").orderBy("rank").collect()
    assert [(r.category, r.avg_rating) for r in streamed] == [(r.category, r.avg_rating) for r in rows]


def test_positions_are_dense_with_other_columns_kept(spark):
    df = spark.range(300_000).select((F.xxhash64("id") % 1000).alias("k"), "id", F.rand(1).alias("measure"))
    found = report_positions(df, [F.col("k"), F.col("id")])
    assert found.agg(F.min("pos"), F.max("pos"), F.countDistinct("pos")).first()[:] == (1, 300_000, 300_000)


def test_months_are_utc_and_odd_timestamps_are_left_out(spark, new_york):
    lines = [f"1::1::4::{t}" for t in (1601512200, 1601512200000000000, -99999999999999)]  # the first: 2020-10-01 00:30
    assert [(r.month, r.n_ratings) for r in movies.monthly_ratings(lines_df(spark, lines)).collect()] == [("2020-10", 1)]


def test_small_groups_of_raters_are_exact(spark):
    lines = [f"{u}::{m}::3::1" for m in range(40) for u in range(m * 1000, m * 1000 + m + 1)]
    found = movies.approx_distinct_raters(lines_df(spark, lines)).collect()
    assert {int(r.movie_id): r.raters for r in found} == {m: m + 1 for m in range(40)}


MOVIES = ["1::A (2000)::Fantasy", "2::B (2001)::Drama|Fantasy\r", "x", "3::C (2002)::Fantasy"]
RATINGS = ["1::1::5::1", "2::1::4::1", "1::3::2::1", "bad"]


def test_suite_reads_text_and_counts_written_lines(spark, scratch, tmp_path):
    inputs = {"movies": MOVIES, "ratings": RATINGS, "trips": ["B1,1/1/2015,1,2"], "videos": VIDEO_LINES}
    for name, lines in inputs.items():
        (tmp_path / name).write_bytes("\n".join(lines).encode())
    rows = run_reports(spark, {n: f"{scratch}/{n}" for n in inputs}, f"{scratch}/out", 3, "text").collect()
    assert {r.report: r.n_rows for r in rows} == {
        "genre_counts": 3, "weekday_totals": 1, "top_rated_movies": 2, "top_rated_categories": 3
    }


def test_movie_report_of_a_folder(spark, scratch, tmp_path):
    (tmp_path / "in").mkdir()
    files = {"movies.dat": MOVIES, "ratings.dat": RATINGS, "Movies.dat": ["9::Z (1)::Fantasy"], "ratings.dat.bak": ["1::3::5::1"]}
    for name, lines in files.items():
        (tmp_path / "in" / name).write_text("\n".join(lines))
    for _ in range(2):
        found = movie_folder_report(spark, f"{scratch}/in", f"{scratch}/out", 10)
        assert [r.line for r in found.collect()] == ["C (2002)\t2.0", "A (2000)\t4.5"]
    bad = spark.read.parquet(f"{scratch}/out/bad_lines")
    assert sorted(r.line for r in bad.collect()) == ["bad", "x"]
    with pytest.raises(ValueError):
        movie_folder_report(spark, f"{scratch}/in", f"{scratch}/out", 0)


def test_bad_lines_and_dialect_differences(spark):
    one = lambda *lines: lines_df(spark, lines)
    bad = quality.bad_lines(one(*MOVIES), one(*RATINGS), one("B1,1/1/2015,1,n/a", "B1,1/1/2015,1,2"), one("a|b|c"))
    assert sorted((r.source, r.line) for r in bad.collect()) == [
        ("movie_lines", "x"), ("rating_lines", "bad"), ("trip_lines", "B1,1/1/2015,1,n/a"), ("video_lines", "a|b|c")
    ]


def test_dialects_differ_in_dropped_and_extra_fields(spark):
    found = genres.dialect_diff_genres(lines_df(spark, ["5::Alone", "6::B (2000)::Drama"])).collect()
    assert [tuple(r) for r in found] == [("Alone", 0, 1)]
    found = trips.dialect_diff_weekday_totals(lines_df(spark, ["B1,1/1/2015,1,2,9", "B1,1/1/2015,3,4"])).collect()
    assert [tuple(r) for r in found] == [("B1", "THR", 4, 6, 3, 4)]


def test_parsed_lines_are_kept_without_their_text(spark, scratch):
    parsed = ingest_movies(lines_df(spark, [*MOVIES, "x7::D (2003)::Drama", ""]), integer_id=True)
    kept = parsed.kept(f"{scratch}/kept")
    assert sorted(kept.rows.collect()) == sorted(parsed.rows.collect())
    assert sorted(kept.rejects.collect()) == sorted(parsed.rejects.collect())
    assert all(f"{scratch}/kept" in path for part in (kept.rows, kept.rejects) for path in part.inputFiles())
    assert {r.movie_id for r in kept.rows_despite(ID_NOT_INTEGER).collect()} == {"1", "2", "3", "x7"}
    assert kept.tagged.where("reason is null and line is not null").isEmpty()


def test_profiles_shuffle_digests_and_not_lines(spark):
    long = "B1,1/1/2015,1," + "9" * 5000
    lines = lines_df(spark, [long, long, "", "B1,1/1/2015,1,2", "B1,1/1/2015,1,2", "B1,1/1/2015,1,3"])
    found = quality.input_profile(lines, lines, lines, lines)
    assert [tuple(r) for r in found.where("source = 'trip_lines'").collect()] == [("trip_lines", 6, 1, 3, 2, 2)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate [digest" in plan and "Aggregate [line" not in plan
    assert {r.n_lines for r in quality.input_profile(*[lines.limit(0)] * 4).collect()} == {0}
