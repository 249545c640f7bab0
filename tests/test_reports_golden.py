"""The four reports and their loose variants on small hand-made inputs with known output."""

import pytest

from tally.plans import genres, movies, trips, videos
from tests.conftest import lines_df

# Made-up records for these tests.
MOVIES = [
    "1::Paper Harbor (1995)::Animation|Children's|Comedy",
    "2::Glass Dragon, The (1996)::Adventure|Fantasy",
    "3::Night Ledger (1997)::Drama",
    "4::Moon Orchard: Part II (1998)::Fantasy|Comedy",
    "5::Salt Kingdom (1999)::Fantasy",
    "10::Tin Comet (2000)::Sci-Fi|Fantasy",
]
RATINGS = [
    "1::1::5::900000000",
    "1::2::4::900000001",
    "2::2::4::900000002",
    "3::2::4::900000003",
    "4::2::5::900000004",
    "1::4::3::900000005",
    "2::4::4::900000006",
    "1::5::5::900000007",
    "2::10::2::900000008",
    "3::99::5::900000009",
]
TRIPS = [
    "B001,1/1/2015,10,100",
    "B001,01/08/2015,20,250",
    "B001,1/4/2015,5,40",
    "B001,1/5/2015,7,60",
    "B002,1/3/2015,3,30",
    "B002,2/30/2015,4,44",
]
VIDEOS = [
    "v01|u1|700|Music|210|1500|4.5",
    "v02|u2|710|Music|180|900|4.0",
    "v03|u3|720|Comedy|95|300|3.0",
    "v04|u4|730|People & Blogs|60|120|4.0625",
    "v05|u5|740| People & Blogs |45|80|4.0",
    "v06|u6|750|Sports|2.5",
]


def ordered_lines(df, order):
    return [r[0] for r in df.orderBy(*order).collect()]


def test_genre_counts(spark):
    rows = genres.genre_counts(lines_df(spark, MOVIES)).rows
    got = {r["genre"]: r["n"] for r in rows.collect()}
    assert got == {
        "Adventure": 1, "Animation": 1, "Children's": 1, "Comedy": 2, "Drama": 1, "Fantasy": 4, "Sci-Fi": 1,
    }


def test_genre_counts_written_in_byte_order(spark, scratch):
    rows = genres.genre_counts(lines_df(spark, MOVIES)).rows
    genres.save_genre_counts(rows, f"{scratch}/out")
    written = [r[0] for r in spark.read.text(f"{scratch}/out").collect()]
    assert written == [
        "Adventure\t1", "Animation\t1", "Children's\t1", "Comedy\t2", "Drama\t1", "Fantasy\t4", "Sci-Fi\t1",
    ]


def test_weekday_totals_written(spark, scratch):
    rows = trips.weekday_totals(lines_df(spark, TRIPS)).rows
    trips.save_weekday_totals(rows, f"{scratch}/out")
    written = [r[0] for r in spark.read.text(f"{scratch}/out").collect()]
    assert written == [
        "B001,SUN\t40,5", "B001,MON\t60,7", "B001,THR\t350,30", "B002,MON\t44,4", "B002,SAT\t30,3",
    ]


def test_top_rated_movies_written_ascending(spark, scratch):
    report = movies.top_rated_movies(lines_df(spark, MOVIES), lines_df(spark, RATINGS), 3)
    movies.save_top_rated_movies(report.rows, f"{scratch}/out")
    written = [r[0] for r in spark.read.text(f"{scratch}/out").collect()]
    assert written == ["Moon Orchard: Part II (1998)\t3.5", "Glass Dragon, The (1996)\t4.3", "Salt Kingdom (1999)\t5.0"]


def test_top_rated_categories_written_ascending(spark, scratch):
    report = videos.top_rated_categories(lines_df(spark, VIDEOS), 2)
    videos.save_top_rated_categories(report.rows, f"{scratch}/out")
    written = [r[0] for r in spark.read.text(f"{scratch}/out").collect()]
    assert written == ["People & Blogs 4.0313", "Music 4.2500"]


def test_loose_reports_equal_strict_on_clean_input(spark):
    strict = genres.genre_counts(lines_df(spark, MOVIES)).rows.collect()
    loose = genres.genre_counts_loose(lines_df(spark, MOVIES)).collect()
    assert sorted(map(tuple, strict)) == sorted(map(tuple, loose))
    strict = trips.weekday_totals(lines_df(spark, TRIPS)).rows.collect()
    loose = trips.weekday_totals_loose(lines_df(spark, TRIPS)).rows.collect()
    assert sorted(map(tuple, strict)) == sorted(map(tuple, loose))


def test_loose_tuples_written(spark, scratch):
    genres.save_genre_counts_loose(genres.genre_counts_loose(lines_df(spark, MOVIES)), f"{scratch}/out")
    written = sorted(r[0] for r in spark.read.text(f"{scratch}/out").collect())
    assert "(Fantasy,4)" in written and len(written) == 7
    with pytest.raises(Exception):
        genres.save_genre_counts_loose(genres.genre_counts_loose(lines_df(spark, MOVIES)), f"{scratch}/out")


def test_top_k_is_contained_in_top_k_plus_one(spark):
    m, r = lines_df(spark, MOVIES), lines_df(spark, RATINGS)
    for k in (1, 2, 3):
        small = {x["movie_id"] for x in movies.top_rated_movies(m, r, k).rows.collect()}
        large = {x["movie_id"] for x in movies.top_rated_movies(m, r, k + 1).rows.collect()}
        assert small <= large and len(small) == k


def test_k_below_one_is_refused(spark):
    with pytest.raises(ValueError):
        movies.top_rated_movies(lines_df(spark, MOVIES), lines_df(spark, RATINGS), 0)
    with pytest.raises(ValueError):
        videos.top_rated_categories(lines_df(spark, VIDEOS), 0)
