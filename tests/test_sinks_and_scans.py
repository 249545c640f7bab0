"""Written text layouts read back, folder scans and write modes."""

# All records and files written here are made up for these tests.

import os

import pytest
from pyspark.sql import functions as F

from tally.plans import genres, roundtrip, trips
from tally.sinks import write_key_value, write_spaced
from tally.sources import read_lines, read_movie_dir
from tests.conftest import lines_df
from tests.test_reports_golden import MOVIES, RATINGS, TRIPS, VIDEOS


def test_text_scan_keeps_cr_and_replaces_bad_bytes(spark, scratch):
    folder = f"{scratch}/text"
    os.makedirs(folder)
    # Made-up bytes: a CRLF line, a blank line, an invalid UTF-8 byte and no final newline.
    with open(f"{folder}/a.txt", "wb") as fh:
        fh.write(b"one\r\n\ntwo \xe9 three\nlast")
    got = sorted(r["line"] for r in read_lines(spark, folder).collect())
    assert got == sorted(["one\r", "", "two � three", "last"])


def test_movie_dir_reads_only_exact_names(spark, scratch):
    folder = f"{scratch}/dir"
    os.makedirs(folder)
    for name, rows in [("movies.dat", MOVIES), ("ratings.dat", RATINGS), ("notes.txt", ["77::X::Fantasy"]),
                       ("Movies.dat", ["78::Y::Fantasy"]), ("ratings.dat.bak", ["1::78::5::0"])]:
        with open(f"{folder}/{name}", "w", encoding="utf-8") as fh:
            fh.write("\n".join(rows) + "\n")
    movie_lines, rating_lines = read_movie_dir(spark, folder)
    assert movie_lines.count() == len(MOVIES) and rating_lines.count() == len(RATINGS)
    counts = {r["movie_id"]: r["n_ratings"] for r in roundtrip.movie_dir_rating_counts(spark, folder).collect()}
    assert counts == {"1": 1, "2": 4, "3": 0, "4": 2, "5": 1, "10": 1}


def test_key_value_nulls_keep_layout(spark, scratch):
    df = spark.createDataFrame([("a", None, 1, None), (None, "b", None, 2)], "k1 string, k2 string, v1 int, v2 int")
    write_key_value(df, ["k1", "k2"], ["v1", "v2"], f"{scratch}/kv")
    got = sorted(r[0] for r in spark.read.text(f"{scratch}/kv").collect())
    assert got == [",b\t,2", "a,\t1,"]


def test_spaced_and_modes(spark, scratch):
    df = spark.createDataFrame([("People & Blogs", "4.0313")], "c string, s string")
    write_spaced(df, ["c", "s"], f"{scratch}/sp")
    assert [r[0] for r in spark.read.text(f"{scratch}/sp").collect()] == ["People & Blogs 4.0313"]
    with pytest.raises(Exception):
        write_spaced(df, ["c", "s"], f"{scratch}/sp", mode="errorifexists")
    with pytest.raises(ValueError):
        write_spaced(df, ["c", "s"], f"{scratch}/sp", mode="append")


def test_failed_overwrite_keeps_the_earlier_report(spark, scratch):
    write_spaced(spark.createDataFrame([("old", 1)], "c string, n int"), ["c", "n"], f"{scratch}/safe")
    broken = spark.range(100).select(F.expr("if(id = 99, raise_error('made up'), 'new')").alias("c"), "id")
    with pytest.raises(Exception, match="made up"):
        write_spaced(broken, ["c", "id"], f"{scratch}/safe")
    assert [r[0] for r in spark.read.text(f"{scratch}/safe").collect()] == ["old 1"]
    write_spaced(spark.range(100), ["id", "id"], f"{scratch}/safe", order=[F.col("id").desc()])
    parts = sorted(f for f in os.listdir(f"{scratch}/safe") if f.startswith("part-"))
    lines = [line.split()[0] for f in parts for line in open(f"{scratch}/safe/{f}", encoding="utf-8")]
    assert lines == [str(i) for i in range(99, -1, -1)]


def test_write_modes_demo(spark, scratch):
    out = roundtrip.write_modes_demo(spark, lines_df(spark, MOVIES), lines_df(spark, TRIPS), f"{scratch}/modes")
    rows = out.collect()
    over = sorted(r["line"] for r in rows if r["mode"] == "overwrite")
    kept = sorted(r["line"] for r in rows if r["mode"] == "errorifexists")
    assert len(over) == 5 and all("," in x.split("\t")[0] for x in over)
    assert len(kept) == 7 and "Fantasy\t4" in kept


def test_report_order_is_byte_order_of_base_and_comma(spark, scratch):
    df = lines_df(spark, ["B1,1/4/2015,1,1", "B1 X,1/4/2015,1,1", "b1,1/4/2015,1,1", "B1,x,1,1"])
    pos = trips.weekday_report_positions(trips.weekday_totals(df).rows)
    order = [(r["base"], r["weekday"]) for r in pos.orderBy("pos").collect()]
    assert order == [("B1 X", "SUN"), ("B1", "0"), ("B1", "SUN"), ("b1", "SUN")]
    assert [r["pos"] for r in pos.orderBy("pos").collect()] == [1, 2, 3, 4]


def test_report_suite(spark, scratch):
    from tally.plans.suite import run_reports

    paths = {}
    for name, rows in [("movies", MOVIES), ("ratings", RATINGS), ("trips", TRIPS + ["bad"]), ("videos", VIDEOS + [""])]:
        paths[name] = f"{scratch}/{name}.parquet"
        lines_df(spark, rows).write.parquet(paths[name])
    with pytest.raises(ValueError):
        run_reports(spark, paths, f"{scratch}/out0", 0)
    assert not os.path.exists(f"{scratch}/out0")
    with pytest.raises(Exception):
        run_reports(spark, {**paths, "videos": f"{scratch}/missing"}, f"{scratch}/out1", 2)
    assert not os.path.exists(f"{scratch}/out1")
    summary = {r["report"]: (r["n_rows"], r["n_bad"]) for r in run_reports(spark, paths, f"{scratch}/out", 2).collect()}
    assert summary == {"genre_counts": (7, 0), "weekday_totals": (5, 1), "top_rated_movies": (2, 0), "top_rated_categories": (2, 0)}
    again = {r["report"]: r["n_rows"] for r in run_reports(spark, paths, f"{scratch}/out", 3).collect()}
    assert again["top_rated_movies"] == 3
