"""Approximate statistics against exact values, and the rating-offset model against a
plain re-implementation on a small table."""

import math
from collections import defaultdict

from pyspark.sql import functions as F

from tally.plans import movies, trips, videos
from tally.sources.ingest import ingest_ratings, ingest_trips, ingest_videos


def test_approx_distinct_raters_within_bounds(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/rating_lines.parquet")
    est = {r["movie_id"]: r["raters"] for r in movies.approx_distinct_raters(lines).collect()}
    rows = ingest_ratings(lines).rows
    exact = {r["movie_id"]: r["c"] for r in rows.groupBy("movie_id").agg(F.countDistinct("user_id").alias("c")).collect()}
    assert est.keys() == exact.keys()
    errors = [abs(est[m] - c) / c for m, c in exact.items()]
    assert max(errors) <= 0.25
    assert sum(e <= 0.10 for e in errors) >= 0.95 * len(errors)
    assert all(abs(est[m] - c) / c <= 0.10 for m, c in exact.items() if c <= 100)


def test_approx_median_rank_error(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/video_lines.parquet")
    med = {r["category"]: r["median"] for r in videos.approx_category_median(lines).collect()}
    rates = defaultdict(list)
    for r in ingest_videos(lines).rows.collect():
        rates[r["category"]].append(r["rate"])
    for cat, values in rates.items():
        values.sort()
        n = len(values)
        middle = math.ceil(n / 2)
        ranks = [i + 1 for i, v in enumerate(values) if v == med[cat]]
        assert ranks, cat
        assert min(abs(r - middle) for r in ranks) <= max(0.01 * n, 1)


def test_sampled_totals_close_to_exact(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/trip_lines.parquet")
    est = trips.approx_weekday_totals(lines, fraction=0.5, seed=3)
    exact = trips.weekday_totals(lines).rows
    joined = est.join(exact, ["base", "weekday"]).where(F.col("n_sampled") >= 30).collect()
    assert joined
    within = [abs(r["trips_est"] - r["trips"]) <= 4 * r["trips_se"] for r in joined]
    assert sum(within) >= 0.95 * len(within)


def _plain_biases(rows, rounds=10, reg=10.0):
    """Direct implementation of the alternating updates on a list of (movie, user, r)."""
    mu = sum(r for _, _, r in rows) / len(rows)
    bu = defaultdict(float)
    bm = {}
    by_movie, by_user = defaultdict(list), defaultdict(list)
    for m, u, r in rows:
        by_movie[m].append((u, r))
        by_user[u].append((m, r))
    for _ in range(rounds):
        bm = {m: sum(r - mu - bu[u] for u, r in v) / (reg + len(v)) for m, v in by_movie.items()}
        bu = defaultdict(float, {u: sum(r - mu - bm[m] for m, r in v) / (reg + len(v)) for u, v in by_user.items()})
    return mu, bm
