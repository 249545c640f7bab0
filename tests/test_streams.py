"""Streaming reports: after all files, equal to the batch report; restarts count each line once."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tally.functions.dates import lenient_mdy_date
from tally.sources.ingest import ingest_trips
from tally.plans import genres, movies, trips, videos
from tally.streaming import incremental, windowed
from tally.streaming.tables import ReplacedTable, SummedTable, parts_after
from tests.conftest import lines_df


def _arrivals(spark, table, folder, n):
    """Split a line table into n Parquet files of consecutive line_id ranges."""
    lines = spark.read.parquet(table).select("line_id", "line")
    staging = f"{folder}_all"
    lines.repartitionByRange(n, "line_id").sortWithinPartitions("line_id").write.parquet(staging)
    return staging, sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_genre_counts_stream_restart(spark, sf001, scratch):
    staging, files = _arrivals(spark, f"{sf001}/movie_lines.parquet", f"{scratch}/src", 4)
    source = f"{scratch}/src"
    os.makedirs(source)
    state = f"{scratch}/state"
    for i, name in enumerate(files):
        os.link(f"{staging}/{name}", f"{source}/{name}")
        if i % 2 == 1 or i == len(files) - 1:
            # stop and restart the job after every second file
            _run(incremental.genre_counts_stream(spark, source, state))
    _run(incremental.genre_counts_stream(spark, source, state))
    got = sorted(map(tuple, incremental.current_genre_counts(spark, state).collect()))
    lines = spark.read.parquet(f"{sf001}/movie_lines.parquet")
    want = sorted(map(tuple, genres.genre_counts(lines).rows.collect()))
    assert got == want
    quarantined = spark.read.parquet(f"{state}/quarantine").count()
    assert quarantined == genres.genre_counts(lines).rejects.count()


def test_weekday_and_movie_stats_streams(spark, sf001, scratch):
    for table, start, current, batch in [
        ("trip_lines", incremental.weekday_totals_stream, incremental.current_weekday_totals, lambda df: trips.weekday_totals(df).rows),
        ("rating_lines", incremental.movie_rating_stats_stream, incremental.current_movie_rating_stats, None),
    ]:
        staging, _ = _arrivals(spark, f"{sf001}/{table}.parquet", f"{scratch}/{table}", 3)
        state = f"{scratch}/{table}-state"
        _run(start(spark, staging, state))
        got = current(spark, state)
        lines = spark.read.parquet(f"{sf001}/{table}.parquet")
        if batch is not None:
            want = batch(lines)
            assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
        else:
            stats = movies.rating_stats(movies.ingest_ratings(lines).rows)
            want = {r["movie_id"]: (r["n_ratings"], r["sum_rating"]) for r in stats.collect()}
            have = {r["movie_id"]: (r["n_ratings"], r["sum_rating"]) for r in got.collect()}
            assert have == want
            last = {r["movie_id"]: r["last_line_id"] for r in got.collect()}
            assert last["1"] == movies.ingest_ratings(lines).rows.where("movie_id = '1'").agg({"line_id": "max"}).first()[0]


def test_ranked_streams_equal_batch(spark, sf001, scratch):
    videos_src, _ = _arrivals(spark, f"{sf001}/video_lines.parquet", f"{scratch}/v", 3)
    _run(incremental.top_rated_categories_stream(spark, videos_src, f"{scratch}/vs", 3))
    got = incremental.current_ranking(spark, f"{scratch}/vs").select("category", "avg_rating")
    want = videos.top_rated_categories(spark.read.parquet(f"{sf001}/video_lines.parquet"), 3).rows
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select("category", "avg_rating").collect()))

    movie_lines = spark.read.parquet(f"{sf001}/movie_lines.parquet").select("line_id", "line")
    ratings_src, _ = _arrivals(spark, f"{sf001}/rating_lines.parquet", f"{scratch}/r", 3)
    _run(incremental.top_rated_movies_stream(spark, movie_lines, ratings_src, f"{scratch}/rs", 10))
    got = incremental.current_ranking(spark, f"{scratch}/rs").select("movie_id", "title", "avg_rating")
    rating_lines = spark.read.parquet(f"{sf001}/rating_lines.parquet")
    want = movies.top_rated_movies(movie_lines, rating_lines, 10).rows.select("movie_id", "title", "avg_rating")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_ratings_are_combined_before_they_meet_the_tagged_movies(spark, scratch, monkeypatch):
    plans, add = [], SummedTable.add

    def planned(table, delta, batch):
        plans.append(delta._jdf.queryExecution().optimizedPlan().toString())
        add(table, delta, batch)

    monkeypatch.setattr(SummedTable, "add", planned)
    # Made-up lines.
    lines_df(spark, ["1::1::5::0", "2::1::4::0", "3::2::1::0"]).coalesce(1).write.parquet(f"{scratch}/in")
    tagged = lines_df(spark, ["1::One (2000)::Fantasy", "2::Two (2001)::Drama"])
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for many tagged movies
    try:
        _run(incremental.top_rated_movies_stream(spark, tagged, f"{scratch}/in", f"{scratch}/state", 10))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plans[0].index("Join LeftSemi") < plans[0].index("Aggregate")
    ranked = incremental.current_ranking(spark, f"{scratch}/state")
    assert [(r.movie_id, r.title, r.avg_rating) for r in ranked.collect()] == [("1", "One (2000)", "4.5")]


def _trips(spark, folder, files):
    """Each list of (date, trips) as one file of made-up trip lines, in order."""
    n = 0
    for rows in files:
        lines = [(n + i, f"B1,{date},1,{trips}") for i, (date, trips) in enumerate(rows)]
        n += len(lines)
        spark.createDataFrame(lines, "line_id bigint, line string").coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_daily_trips_close_days_in_spite_of_stray_dates(spark, scratch):
    # The 13th month reads as January of the next year and must not close the days between.
    first = [("1/1/2015", 1)] * 300 + [("13/1/2015", 7)]
    second = [("2/15/2015", 2)] * 200 + [("1/1/2015", 5), ("2/10/2015", 4)]
    third = [("2/16/2015", 1), ("1/1/2015", 9), ("1/20/2015", 3), ("", 8)]
    source = _trips(spark, f"{scratch}/in", [first, second, third])
    _run(windowed.daily_trips_stream(spark, source, f"{scratch}/state", lateness_days=30))
    rows = lambda df: sorted((str(r.day), r.n_lines, r.trips) for r in df.collect())
    assert rows(spark.read.parquet(f"{scratch}/state/result")) == [("2015-01-01", 301, 305)]
    assert rows(spark.read.parquet(f"{scratch}/state/late")) == [("2015-01-01", 1, 9)]
    still_open = [("2015-01-20", 1, 3), ("2015-02-10", 1, 4), ("2015-02-15", 200, 400), ("2015-02-16", 1, 1), ("2016-01-01", 1, 7)]
    assert rows(windowed.open_days(spark, f"{scratch}/state")) == still_open


def test_daily_trips_parse_each_line_once(spark, scratch, monkeypatch):
    parsed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            parsed.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(windowed, "ingest_trips", lambda lines: ingest_trips(lines.mapInArrow(counted, lines.schema)))
    source = _trips(spark, f"{scratch}/in", [[("1/1/2015", 1)] * 30, [("2/15/2015", 2)] * 20])
    _run(windowed.daily_trips_stream(spark, source, f"{scratch}/state"))
    assert parsed.value == 50


def test_every_dated_line_counts_once(spark, sf001, scratch):
    source, _ = _arrivals(spark, f"{sf001}/trip_lines.parquet", f"{scratch}/t", 6)
    _run(windowed.daily_trips_stream(spark, source, f"{scratch}/s", lateness_days=5))
    parts = [spark.read.parquet(f"{scratch}/s/{name}") for name in ("result", "late")]
    parts.append(windowed.open_days(spark, f"{scratch}/s"))
    lines, trips = (sum(p.agg({c: "sum"}).first()[0] or 0 for p in parts) for c in ("n_lines", "trips"))
    dated = ingest_trips(spark.read.parquet(f"{sf001}/trip_lines.parquet")).rows.where(
        lenient_mdy_date(F.col("date_text")).isNotNull()
    )
    assert (lines, trips) == tuple(dated.agg(F.count("*"), F.sum("trips")).first())
    assert parts[0].groupBy("day", "base").count().where("count > 1").isEmpty()


def test_unreadable_state_is_an_error(spark, scratch):
    table = SummedTable(f"{scratch}/none", ["k"], ["n"])
    with pytest.raises(AnalysisException):
        table.read(spark)
    with pytest.raises(AnalysisException):  # batch 1 builds on batch 0
        table.add(spark.createDataFrame([("a", 1)], "k string, n bigint"), 1)


def test_parts_cover_all_batches_once():
    for batch in range(70):
        parts = parts_after(batch)
        assert sorted(n for first, last in parts for n in range(first, last + 1)) == list(range(batch + 1))
        assert len(parts) <= (batch + 1).bit_length()


def test_twenty_batches_write_little_and_keep_few_parts(spark, scratch):
    table, result = SummedTable(f"{scratch}/t", ["k"], ["n"], ["last"]), ReplacedTable(f"{scratch}/r")
    batch = lambda i: spark.createDataFrame([(f"own{i}", 1, i), ("all", 2, i)], "k string, n bigint, last bigint").coalesce(1)
    written = 0
    for i in range(20):
        for _ in range(1 + i % 2):  # every second batch runs twice, as after a failure
            table.add(batch(i), i)
            result.write(batch(i), i)
        first, last = parts_after(i)[0]
        written += spark.read.parquet(f"{scratch}/t/batches={first}-{last}").count()
        assert len(os.listdir(f"{scratch}/t")) <= 8 and len(os.listdir(f"{scratch}/r")) <= 2
    assert written < 80  # the whole table each time would be 230 rows
    assert sorted(map(tuple, table.read(spark).collect())) == sorted([("all", 40, 19)] + [(f"own{i}", 1, i) for i in range(20)])
    assert result.read(spark).count() == 2
    # A new run goes on where the last one stopped and leaves its files alone.
    again, before = SummedTable(table.root, ["k"], ["n"], ["last"]), set(os.listdir(table.root))
    for i in range(20, 24):
        again.add(batch(i), i)
    assert before <= set(os.listdir(table.root)) and again.read(spark).where("k = 'all'").first()["n"] == 48
