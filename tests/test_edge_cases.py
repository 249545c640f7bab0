"""Edge cases of the ingest rules, dates, rounding, ties and failure handling."""

# All record lines in this module are made up for these tests.

import pytest
from pyspark.sql import functions as F

from tally.functions.numbers import half_up_text
from tally.operators.calendar import with_weekday
from tally.plans import genres, movies, trips, videos
from tally.operators.tags import filter_by_tag
from tally.plans.trips import ingest_trips_or_fail
from tally.sources.ingest import (
    ingest_movies,
    ingest_movies_loose,
    ingest_ratings,
    ingest_trips,
    ingest_trips_loose,
    ingest_videos,
)
from tests.conftest import lines_df
from tests.test_reports_golden import MOVIES, RATINGS


def genres_of(spark, lines, loose=False):
    df = lines_df(spark, lines)
    rows = genres.genre_counts_loose(df) if loose else genres.genre_counts(df).rows
    return {r["genre"]: r["n"] for r in rows.collect()}


def test_empty_list_elements(spark):
    assert genres_of(spark, ["1::T::A||B|"]) == {"A": 1, "B": 1}
    assert genres_of(spark, ["1::T::A||B|"], loose=True) == {"A": 1, "": 1, "B": 1}


def test_missing_genre_field(spark):
    assert genres_of(spark, ["1::T::"]) == {}
    assert genres_of(spark, ["1::T::"], loose=True) == {"T": 1}


def test_blank_line(spark):
    assert genres_of(spark, [""]) == {}
    assert genres_of(spark, [""], loose=True) == {"": 1}
    report = genres.genre_counts(lines_df(spark, [""]))
    assert report.rejects.count() == 0


def test_loose_lists(spark):
    df = lines_df(spark, ["1::T::A||B|", "1::T::", "", "1::T::|||", "::", "a:::"])
    got = [r["genres"] for r in ingest_movies_loose(df).orderBy("line_id").collect()]
    assert got == [["A", "", "B"], ["T"], [""], [], [""], [":"]]


def test_extra_fields_and_at_sign(spark):
    assert genres_of(spark, ["1::T::A::2::U::B"]) == {}
    assert genres_of(spark, ["1::Me @ Home::Drama"]) == {"Drama": 1}


def test_elements_not_trimmed(spark):
    assert genres_of(spark, ["1::T::A| A|a|A"]) == {"A": 2, " A": 1, "a": 1}


def test_movie_id_must_be_integer_for_genre_report(spark):
    df = lines_df(spark, ["x1::T::A", " 7 ::T::B", "99999999999::T::C"])
    assert genres_of(spark, ["x1::T::A", " 7 ::T::B", "99999999999::T::C"]) == {"B": 1}
    assert ingest_movies(df).rows.count() == 3
    reasons = {r["line_id"]: r["reason"] for r in genres.genre_counts(df).rejects.collect()}
    assert set(reasons) == {0, 2}


def test_trip_padding_and_malformed(spark):
    df = lines_df(spark, ["B1,1/1/2015, 1, 2", "base,date,vehicles,trips", "B1,1/1/2015,1,2,x", "B,1/1/2015,n/a,3", ""])
    rows = ingest_trips(df).rows.collect()
    assert [(r["active_vehicles"], r["trips"]) for r in rows] == [(1, 2)]
    assert ingest_trips(df).rejects.count() == 3


def test_loose_trips(spark):
    df = lines_df(spark, ["B1,1/1/2015,1,2,x", "B,,3,4", "B,1/1/2015,3,", "", "B1,1/1/2015, 1, 2"])
    rows = [tuple(r) for r in ingest_trips_loose(df).rows.orderBy("line_id").collect()]
    assert rows == [(0, "B1", "1/1/2015", 1, 2), (1, "B", "", 3, 4), (4, "B1", "1/1/2015", 1, 2)]
    totals = {(r["base"], r["weekday"]) for r in trips.weekday_totals_loose(df).rows.collect()}
    assert ("B", "0") in totals


@pytest.mark.parametrize(
    "text,num,label",
    [
        ("13/1/2015", 5, "FRI"),
        ("1/1/2015 0:11:00", 4, "THR"),
        ("1/1/15", -1, "0"),
        ("2015-01-01", -1, "0"),
        ("2/30/2015", 1, "MON"),
        ("0/10/2015", 3, "WED"),
        ("6/0/2015", 0, "SUN"),
        ("01/08/2015", 4, "THR"),
        (" \t1/8/2015", 4, "THR"),
        ("1/1/20155", -1, "0"),
        ("", -1, "0"),
    ],
)
def test_lenient_dates(spark, text, num, label):
    df = spark.createDataFrame([(text,)], "date_text string")
    row = with_weekday(df).first()
    assert (row["weekday_num"], row["weekday"]) == (num, label)


def test_64_bit_sums(spark):
    df = lines_df(spark, ["B,1/1/2015,1,2000000000", "B,1/1/2015,1,2000000000"])
    assert trips.weekday_totals(df).rows.first()["trips"] == 4000000000


def test_half_up_is_exact(spark):
    cases = [(17, 4, 1, "4.3"), (3, 1, 1, "3.0"), (-1, 4, 1, "-0.3"), (129, 32, 4, "4.0313"), (87, 20, 1, "4.4")]
    df = spark.createDataFrame([(t, n) for t, n, _, _ in cases], "t bigint, n bigint")
    got = df.select(half_up_text(F.col("t"), F.col("n"), 1).alias("a1"), half_up_text(F.col("t"), F.col("n"), 4).alias("a4")).collect()
    for (t, n, places, want), row in zip(cases, got):
        assert (row["a1"] if places == 1 else row["a4"]) == want


def test_ties_go_to_smaller_id(spark):
    m = lines_df(spark, ["2::A::Fantasy", "10::B::Fantasy"])
    r = lines_df(spark, ["1::2::4::0", "1::10::4::0"])
    assert [x["movie_id"] for x in movies.top_rated_movies(m, r, 1).rows.collect()] == ["10"]


def test_ranking_precedes_rounding(spark):
    m = lines_df(spark, ["1::a::Fantasy", "2::b::Fantasy"])
    # means 4.21 and 4.24
    r = lines_df(spark, [f"{u}::1::{x}::0" for u, x in enumerate([4] * 79 + [5] * 21)] + [f"{u}::2::{x}::0" for u, x in enumerate([4] * 76 + [5] * 24)])
    best = movies.top_rated_movies(m, r, 1).rows.collect()
    assert [(x["movie_id"], x["avg_rating"]) for x in best] == [("2", "4.2")]


def test_unrated_movie_last_with_nan(spark):
    m = lines_df(spark, MOVIES + ["6::New::Fantasy"])
    rows = movies.top_rated_movies(m, lines_df(spark, RATINGS), 100).rows.orderBy("rank").collect()
    assert len(rows) == 5 and (rows[-1]["title"], rows[-1]["avg_rating"]) == ("New", "NaN")


def test_join_key_is_text_and_repeats_do_not_multiply(spark):
    m = lines_df(spark, MOVIES + [MOVIES[1]])
    r = lines_df(spark, RATINGS + ["9::02::1::0"])
    rows = movies.top_rated_movies(m, r, 3).rows.orderBy("rank").collect()
    assert [x["avg_rating"] for x in rows] == ["5.0", "4.3", "3.5"]


def test_fractional_rating_is_malformed(spark):
    r = lines_df(spark, RATINGS + ["9::3::4.5::0", "9::3::five::0", "9::3::4", "", "anon::3::4::0"])
    parsed = ingest_ratings(r)
    assert parsed.rows.count() == len(RATINGS)
    assert parsed.rejects.count() == 4


def test_tag_is_whole_case_sensitive_element(spark):
    m = lines_df(spark, ["1::A::Dark Fantasy|fantasy", "2::B:: Fantasy|Fantasy\r", "3::C::Fantasy|Fantasy"])
    kept = [r["movie_id"] for r in filter_by_tag(ingest_movies(m).rows).collect()]
    assert kept == ["3"]


def test_videos(spark):
    df = lines_df(
        spark,
        ["v||760|Music|99|10|4.0", "a|b|c", "a|b|c|D|1|2|3|4|5|6|7", "a|b|c|Music|N/A", "", "a|b|c| Music |1|2|2.5 ", "a|b|c|Music|1|2|3|"],
    )
    rows = [tuple(r) for r in ingest_videos(df).rows.orderBy("line_id").collect()]
    assert rows == [(0, "99", 4.0), (5, "Music", 2.5), (6, "Music", 3.0)]
    assert ingest_videos(df).rejects.count() == 4


def test_require_valid_stops_on_bad_line(spark):
    good = lines_df(spark, ["B1,1/1/2015,1,2", "", "B2,1/2/2015,3,4"])
    assert ingest_trips_or_fail(good).count() == 2
    bad = lines_df(spark, ["B1,1/1/2015,1,2", "base,date,vehicles,trips"])
    with pytest.raises(Exception, match="malformed trip line 1"):
        ingest_trips_or_fail(bad).count()
    with pytest.raises(Exception, match="malformed trip line"):
        ingest_trips_or_fail(bad).where(F.col("line_id") == 0).select("line_id").collect()


def test_categories_k_keeps_all(spark):
    from tests.test_reports_golden import VIDEOS

    rows = videos.top_rated_categories(lines_df(spark, VIDEOS), 100).rows.collect()
    assert len(rows) == 4


def test_only_orphaned_ratings_are_kept_by_user(spark):
    ratings = ["5::1::3::0", "5::2::3::0", "5::2::4::0", "6::2::4::0", "6::02::4::0"]
    found = movies.orphan_ratings(lines_df(spark, ["1::T::A"]), lines_df(spark, ratings))
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, found.collect())) == [("02", 1, 1), ("2", 3, 2)]
