"""Video category reports: top-K categories by mean rate and category profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.exact_mean import sum_written, top_means
from tally.operators.rank import check_k
from tally.plans.common import Report, labelled_rejects
from tally.sinks.text import write_spaced
from tally.sources.ingest import ingest_videos
from tally.plans.sql_parts import VIDEOS_CTE, half_up, with_ctes


def category_sums(videos: DataFrame) -> DataFrame:
    """Exact rate sums of each category, from rows with ``rate`` and ``rate_text``; see ``sum_written``."""
    return sum_written(videos, "category", "rate_text", "rate")


def rank_categories(sums: DataFrame, k: int) -> DataFrame:
    """The K best of a ``category_sums`` table: category, avg_rating and rank."""
    return top_means(sums, "category", k, "avg_rating")


def top_rated_categories(video_lines: DataFrame, k: int) -> Report:
    """The K categories with the highest mean rate, ties to the smaller category.

    Rates count as they are written, with all their digits, so ranking and the four-decimal half-up text
    use the exact mean. Rows carry ``rank`` for writing in report order.
    """
    check_k(k)
    videos = ingest_videos(video_lines, with_text=True)
    out = rank_categories(category_sums(videos.rows), k)
    return Report(out, labelled_rejects(video_lines=videos))


def save_top_rated_categories(ranked: DataFrame, path: str) -> None:
    """Write 'category avg_rating' lines ascending by mean in one file, replacing ``path``."""
    write_spaced(ranked, ["category", "avg_rating"], path, "overwrite", order=[F.col("rank").desc()], single_file=True)


def category_counts(video_lines: DataFrame) -> DataFrame:
    """Per category: valid lines, rate sum and lines with rate 0."""
    return ingest_videos(video_lines).rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rate").alias("rate_sum"), F.count_if(F.col("rate") == 0).alias("n_zero")
    )


def approx_category_median(video_lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median rate per category from a mergeable quantile sketch (rank error ~ 1/accuracy)."""
    rows = ingest_videos(video_lines).rows
    return rows.groupBy("category").agg(F.percentile_approx("rate", 0.5, accuracy).alias("median"))


# DuckDB statement of the three best categories by exact mean rate.
TOP_RATED_CATEGORIES_SQL = (
    with_ctes(VIDEOS_CTE)
    + f"""SELECT category, {half_up('s', 'n', 4)} AS avg_rating
FROM (SELECT category, sum(rate_exact) AS s, count(*) AS n FROM videos_v GROUP BY category)
ORDER BY s / n DESC, category LIMIT 3"""
)

# DuckDB statement of the category profile.
CATEGORY_COUNTS_SQL = (
    with_ctes(VIDEOS_CTE)
    + """SELECT category, count(*) AS n, sum(rate) AS rate_sum, count(*) FILTER (WHERE rate = 0) AS n_zero
FROM videos_v GROUP BY category"""
)

# DuckDB statement of the ingested video rows.
INGEST_VIDEOS_SQL = with_ctes(VIDEOS_CTE) + "SELECT line_id, category, rate FROM videos_v"
