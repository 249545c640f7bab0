"""Reports kept current while line files arrive, restartable without loss or double counting.

Each job reads a folder of Parquet line files (``line_id, line``) as a stream. Every
micro-batch is parsed with the batch ingest rules; its malformed lines go to a
quarantine folder and its partial aggregate is added to the stored table.

Exactly-once comes from the stream's checkpoint (which files form batch N is logged
before N runs) and from idempotent writes: a batch that is re-run after a failure writes
the same parts from the same inputs (see ``tables``), and its quarantine part ``batch=N``.

Layout under ``state_dir``: ``progress`` (stream checkpoint), ``table`` (the sums),
``result`` (a ranked result, where there is one) and ``quarantine``. For every ``..._stream``
the function ``current_...`` returns the report as of the newest batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.operators.aggregate import count_by
from tally.operators.tags import explode_tags
from tally.plans.common import exact_mean
from tally.plans.movies import DEFAULT_TAG, rating_stats, tagged_movies
from tally.plans.trips import MEASURES
from tally.plans.videos import category_sums, rank_categories
from tally.operators.calendar import with_weekday
from tally.operators.aggregate import sum_by
from tally.operators.rank import check_k, top_k
from tally.functions.numbers import half_up_text
from tally.sources.ingest import Parsed, ingest_movies, ingest_ratings, ingest_trips, ingest_videos
from tally.streaming.tables import ReplacedTable, SummedTable

LINE_SCHEMA = "line_id bigint, line string"


def line_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of the Parquet line files arriving in ``source_dir``, oldest first."""
    return (
        spark.readStream.schema(LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def _quarantine(parsed: Parsed, root: str, batch_id: int) -> None:
    parsed.rejects.write.mode("overwrite").parquet(f"{root}/batch={batch_id}")


def _start(
    stream: DataFrame,
    state_dir: str,
    on_batch: Callable[[DataFrame, int], None],
    available_now: bool,
) -> StreamingQuery:
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            on_batch(batch, batch_id)
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", f"{state_dir}/progress")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _genre_table(state_dir: str) -> SummedTable:
    return SummedTable(f"{state_dir}/table", ["genre"], ["n"])


def _weekday_table(state_dir: str) -> SummedTable:
    return SummedTable(f"{state_dir}/table", ["base", "weekday"], list(MEASURES))


def _movie_stats_table(state_dir: str) -> SummedTable:
    return SummedTable(f"{state_dir}/table", ["movie_id"], ["n_ratings", "sum_rating"], ["last_line_id"])


def current_genre_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """genre and n over all lines that ``genre_counts_stream`` has read."""
    return _genre_table(state_dir).read(spark)


def current_weekday_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """base, weekday, trips and active_vehicles over all lines that ``weekday_totals_stream`` has read."""
    return _weekday_table(state_dir).read(spark).select("base", "weekday", "trips", "active_vehicles")


def current_movie_rating_stats(spark: SparkSession, state_dir: str) -> DataFrame:
    """Count, sum, mean and last line id for each movie that ``movie_rating_stats_stream`` has seen."""
    mean = (F.col("sum_rating") / F.col("n_ratings")).cast("double").alias("mean")
    return _movie_stats_table(state_dir).read(spark).select("movie_id", "n_ratings", "sum_rating", mean, "last_line_id")


def current_ranking(spark: SparkSession, state_dir: str) -> DataFrame:
    """The newest ranking of ``top_rated_categories_stream`` or ``top_rated_movies_stream``."""
    return ReplacedTable(f"{state_dir}/result").read(spark)


def genre_counts_stream(
    spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Keep the strict genre report current; the table equals genre_counts over all lines read."""
    table = _genre_table(state_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest_movies(batch, integer_id=True)
        _quarantine(parsed, f"{state_dir}/quarantine", batch_id)
        delta = count_by(explode_tags(parsed.rows.select("genres"), pos=None), ["genre"])
        table.add(delta, batch_id)

    return _start(line_stream(spark, source_dir, files_per_batch), state_dir, on_batch, available_now)


def weekday_totals_stream(
    spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Keep trips and vehicles per (base, weekday) current; late lines still count."""
    table = _weekday_table(state_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest_trips(batch)
        _quarantine(parsed, f"{state_dir}/quarantine", batch_id)
        labelled = with_weekday(parsed.rows.select("base", "date_text", "trips", "active_vehicles"))
        table.add(sum_by(labelled, ["base", "weekday"], MEASURES), batch_id)

    return _start(line_stream(spark, source_dir, files_per_batch), state_dir, on_batch, available_now)


def movie_rating_stats_stream(
    spark: SparkSession, source_dir: str, state_dir: str, files_per_batch: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Merge arriving ratings into per-movie count, sum, mean and last line id.

    A batch is combined per movie id before the merge, so a movie holding a large share
    of the lines adds one row per task, not one per line.
    """
    table = _movie_stats_table(state_dir)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest_ratings(batch)
        _quarantine(parsed, f"{state_dir}/quarantine", batch_id)
        delta = parsed.rows.groupBy("movie_id").agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.sum(F.col("rating").cast("bigint")).alias("sum_rating"),
            F.max("line_id").alias("last_line_id"),
        )
        table.add(delta, batch_id)

    return _start(line_stream(spark, source_dir, files_per_batch), state_dir, on_batch, available_now)


def top_rated_categories_stream(
    spark: SparkSession, source_dir: str, state_dir: str, k: int, files_per_batch: int = 1, available_now: bool = True
) -> StreamingQuery:
    """Keep the top-K category ranking of all video lines read so far.

    Exact rate sums are added to ``table``; after each batch the ranking is made from them
    and replaces the last ``result``.
    """
    check_k(k)
    table = SummedTable(f"{state_dir}/table", ["category", "place"], ["n", "total"])
    result = ReplacedTable(f"{state_dir}/result")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest_videos(batch, with_text=True)
        _quarantine(parsed, f"{state_dir}/quarantine", batch_id)
        table.add(category_sums(parsed.rows), batch_id)
        result.write(rank_categories(table.read(spark, batch_id), k), batch_id)

    return _start(line_stream(spark, source_dir, files_per_batch), state_dir, on_batch, available_now)


def top_rated_movies_stream(
    spark: SparkSession,
    movie_lines: DataFrame,
    source_dir: str,
    state_dir: str,
    k: int,
    tag: str = DEFAULT_TAG,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the top-K tagged movies current while rating lines arrive.

    ``movie_lines`` is read whole. Ratings are combined per movie before they meet the tagged ids, and these sums are
    added to ``table``; after each batch the ranking (unrated movies last, 'NaN')
    is made from them and replaces the last ``result``.
    """
    check_k(k)
    table = SummedTable(f"{state_dir}/table", ["movie_id"], ["n_ratings", "sum_rating"])
    result = ReplacedTable(f"{state_dir}/result")
    stored = f"{state_dir}/movies"
    tagged_movies(ingest_movies(movie_lines).rows, tag).write.mode("overwrite").parquet(stored)
    movies = spark.read.parquet(stored)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = ingest_ratings(batch)
        _quarantine(parsed, f"{state_dir}/quarantine", batch_id)
        delta = rating_stats(parsed.rows).join(movies.select("movie_id"), "movie_id", "left_semi")
        table.add(delta, batch_id)
        scored = movies.join(table.read(spark, batch_id), "movie_id", "left").withColumn("mean", exact_mean("sum_rating", "n_ratings"))
        best = top_k(scored, "mean", k, "movie_id")
        text = F.coalesce(half_up_text(F.col("sum_rating"), F.col("n_ratings"), 1), F.lit("NaN"))
        result.write(best.select("movie_id", "title", text.alias("avg_rating"), "rank"), batch_id)

    return _start(line_stream(spark, source_dir, files_per_batch), state_dir, on_batch, available_now)
