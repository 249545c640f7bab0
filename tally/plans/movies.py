"""Movie and rating reports: top-K by mean rating, per-movie statistics, joins and profiles.

Ratings are always aggregated per movie id before they meet the movies, so every join
has one row per id on both sides and a movie holding a large share of the ratings is
combined map-side instead of reaching one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.operators.aggregate import count_by, mean_by
from tally.operators.decimals import with_fixed_decimal
from tally.operators.join import join_ratings
from tally.operators.rank import check_k, top_k, top_k_per_group
from tally.operators.arrival import with_prior_max
from tally.operators.tags import explode_tags, filter_by_tag
from tally.functions.text import is_int64
from tally.plans.common import Report, exact_mean, labelled_rejects
from tally.session import stored
from tally.sinks.text import write_key_value
from tally.sources.ingest import ingest_movies, ingest_ratings
from tally.plans.sql_parts import MOVIES_CTE, RATINGS_CTE, VIDEOS_CTE, half_up, with_ctes

DEFAULT_TAG = "Fantasy"


def rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie id text: ``n_ratings`` and exact 64-bit ``sum_rating``."""
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.sum(F.col("rating").cast("bigint")).alias("sum_rating")
    )


def tagged_movies(movies: DataFrame, tag: str) -> DataFrame:
    """One row per movie id carrying ``tag``, titled by its smallest tagged title."""
    return filter_by_tag(movies, tag).groupBy("movie_id").agg(F.min("title").alias("title"))


def _rank_movies(movies: DataFrame, stats: DataFrame, k: int) -> DataFrame:
    joined = join_ratings(movies, stats, ratings_unique=True)
    scored = joined.withColumn("mean", exact_mean("sum_rating", "n_ratings"))
    best = top_k(scored, "mean", k, "movie_id")
    return with_fixed_decimal(best, "sum_rating", "n_ratings", 1, "avg_rating", missing="NaN").select(
        "movie_id", "title", "avg_rating", "mean", "rank"
    )


def top_rated_movies(movie_lines: DataFrame, rating_lines: DataFrame, k: int, tag: str = DEFAULT_TAG) -> Report:
    """The K movies carrying ``tag`` with the highest mean rating.

    Unrated movies rank last and print 'NaN'; ties go to the smaller id text. The mean
    is rounded half up to one decimal from its exact sum and count. Rows carry
    ``mean`` and ``rank`` besides the report columns, for writing in report order.
    """
    check_k(k)
    movies = ingest_movies(movie_lines)
    ratings = ingest_ratings(rating_lines)
    return Report(rank_tagged(movies.rows, ratings.rows, k, tag), labelled_rejects(movie_lines=movies, rating_lines=ratings))


def rank_tagged(movies: DataFrame, ratings: DataFrame, k: int, tag: str = DEFAULT_TAG) -> DataFrame:
    """The rows of ``top_rated_movies``, from valid movies and ratings."""
    return _rank_movies(tagged_movies(movies, tag), rating_stats(ratings), k)


def save_top_rated_movies(ranked: DataFrame, path: str) -> None:
    """Write 'title<TAB>avg_rating' lines ascending by mean (unrated first) in one file."""
    write_key_value(ranked, ["title"], ["avg_rating"], path, "overwrite", order=[F.col("rank").desc()], single_file=True)


def top_rated_movies_by_genre(movie_lines: DataFrame, rating_lines: DataFrame, k: int) -> DataFrame:
    """The top-K movie ranking of every genre at once.

    Per genre, a movie's title is its smallest title among the lines carrying that
    genre. The per-genre cut uses a window group limit, so each task forwards at most
    K movies per genre to the final ranking.
    """
    check_k(k)
    movies = ingest_movies(movie_lines).rows
    pairs = explode_tags(movies.select("movie_id", "title", "genres"), pos=None)
    per_genre = pairs.groupBy("genre", "movie_id").agg(F.min("title").alias("title"))
    stats = rating_stats(ingest_ratings(rating_lines).rows)
    scored = per_genre.join(stats, "movie_id", "left").withColumn("mean", exact_mean("sum_rating", "n_ratings"))
    best = top_k_per_group(scored, "genre", "mean", k, "movie_id")
    return with_fixed_decimal(best, "sum_rating", "n_ratings", 1, "avg_rating", missing="NaN").select(
        "genre", "rank", "movie_id", "title", "avg_rating"
    )


def movie_genres(movies: DataFrame) -> DataFrame:
    """Distinct (movie_id, genre) pairs over all lines of each movie."""
    return explode_tags(movies.select("movie_id", "genres"), pos=None).distinct()


def movie_rating_stats(movie_lines: DataFrame, rating_lines: DataFrame) -> DataFrame:
    """Every movie id with its smallest title, sorted distinct genres and rating statistics.

    Genres are deduplicated per (movie, genre) before they are collected, so a movie's
    list is bounded by the genre vocabulary however often its id repeats.
    """
    movies = ingest_movies(movie_lines).rows
    titles = movies.groupBy("movie_id").agg(F.min("title").alias("title"))
    genres = movie_genres(movies).groupBy("movie_id").agg(F.array_sort(F.collect_list("genre")).alias("genres"))
    stats = rating_stats(ingest_ratings(rating_lines).rows)
    joined = titles.join(genres, "movie_id", "left").join(stats, "movie_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "movie_id",
        "title",
        F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
        F.coalesce("n_ratings", zero).alias("n_ratings"),
        F.coalesce("sum_rating", zero).alias("sum_rating"),
        (F.col("sum_rating") / F.col("n_ratings")).cast("double").alias("mean"),
    )


def genre_mean_ratings(movie_lines: DataFrame, rating_lines: DataFrame) -> DataFrame:
    """Mean rating and rating count per genre over every movie carrying it."""
    pairs = movie_genres(ingest_movies(movie_lines).rows)
    stats = rating_stats(ingest_ratings(rating_lines).rows)
    joined = pairs.join(stats, "movie_id", "left")
    out = joined.groupBy("genre").agg(
        F.count(F.lit(1)).alias("n_movies"),
        F.coalesce(F.sum("n_ratings"), F.lit(0)).cast("bigint").alias("n_ratings"),
        F.sum("sum_rating").alias("_sum"),
    )
    return out.select(
        "genre",
        "n_movies",
        "n_ratings",
        F.when(F.col("n_ratings") > 0, F.col("_sum") / F.col("n_ratings")).cast("double").alias("mean"),
    )


def most_rated_movies(rating_lines: DataFrame, k: int) -> DataFrame:
    """The K movie ids with the most valid ratings, with their share of all ratings."""
    check_k(k)
    rows = ingest_ratings(rating_lines).rows
    counts = count_by(rows, ["movie_id"], out="n_ratings")
    best = top_k(counts, "n_ratings", k, "movie_id")
    spark = rating_lines.sparkSession
    # The total is a scalar subquery over the same per-movie counts, evaluated once.
    return spark.sql(
        "SELECT movie_id, n_ratings, "
        "n_ratings / (SELECT sum(n_ratings) FROM {counts}) AS share, rank FROM {best}",
        counts=counts,
        best=best,
    )


def duplicate_movie_ids(movie_lines: DataFrame) -> DataFrame:
    """Movie ids on two or more valid lines, with their distinct titles and variants.

    Three aggregations (per variant, per title, per id) replace distinct counts, and
    each shrinks its input before the next shuffle.
    """
    movies = ingest_movies(movie_lines).rows
    variants = movies.groupBy("movie_id", "title", "genres").agg(F.count(F.lit(1)).alias("n"))
    titles = variants.groupBy("movie_id", "title").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_variants")
    )
    ids = titles.groupBy("movie_id").agg(
        F.sum("n").cast("bigint").alias("n_lines"),
        F.count(F.lit(1)).alias("n_titles"),
        F.sum("n_variants").cast("bigint").alias("n_variants"),
    )
    return ids.where(F.col("n_lines") >= 2)


def orphan_ratings(movie_lines: DataFrame, rating_lines: DataFrame) -> DataFrame:
    """Ratings whose movie id text names no movie, counted per id with distinct users.

    The ids are found first and stored. There are few as a rule, so they are broadcast, and only
    orphaned ratings are kept apart by user.
    """
    movie_ids = ingest_movies(movie_lines).rows.select("movie_id").distinct()
    ratings = ingest_ratings(rating_lines).rows
    unknown = stored(ratings.select("movie_id").distinct().join(movie_ids, "movie_id", "left_anti"), "unknown_ids")
    pairs = count_by(ratings.join(unknown, "movie_id", "left_semi"), ["movie_id", "user_id"])
    return pairs.groupBy("movie_id").agg(
        F.sum("n").cast("bigint").alias("n_ratings"), F.count(F.lit(1)).alias("n_users")
    )


def unrated_movies(movie_lines: DataFrame, rating_lines: DataFrame, tag: str = DEFAULT_TAG) -> DataFrame:
    """Movies no valid rating names: smallest title and whether some line carries ``tag``."""
    movies = ingest_movies(movie_lines).rows.groupBy("movie_id").agg(
        F.min("title").alias("title"), F.bool_or(F.array_contains("genres", F.lit(tag))).alias("tagged")
    )
    rated = ingest_ratings(rating_lines).rows.select("movie_id").distinct()
    return movies.join(rated, "movie_id", "left_anti")


def rating_histogram(rating_lines: DataFrame) -> DataFrame:
    """Rows per (movie id, rating value); out-of-range integer ratings get their own rows."""
    return count_by(ingest_ratings(rating_lines).rows, ["movie_id", "rating"])


def heavy_raters(rating_lines: DataFrame, k: int) -> DataFrame:
    """The K users with the most valid rating lines, with their distinct movies."""
    check_k(k)
    pairs = count_by(ingest_ratings(rating_lines).rows, ["user_id", "movie_id"])
    users = pairs.groupBy("user_id").agg(
        F.sum("n").cast("bigint").alias("n_ratings"), F.count(F.lit(1)).alias("n_movies")
    )
    return top_k(users, "n_ratings", k, "user_id").select("user_id", "n_ratings", "n_movies", "rank")


def movie_means(rating_lines: DataFrame) -> DataFrame:
    """Per movie id: count, exact sum and mean of its valid ratings."""
    stats = rating_stats(ingest_ratings(rating_lines).rows)
    return stats.withColumn("mean", (F.col("sum_rating") / F.col("n_ratings")).cast("double"))


def top_movie_means(rating_lines: DataFrame, k: int) -> DataFrame:
    """The K movie ids with the highest mean rating, ties to the smaller id; rank 1 is best."""
    stats = rating_stats(ingest_ratings(rating_lines).rows).withColumn(
        "exact", exact_mean("sum_rating", "n_ratings")
    )
    best = top_k(stats, "exact", k, "movie_id")
    return best.select("movie_id", (F.col("sum_rating") / F.col("n_ratings")).cast("double").alias("mean"), "rank")


def fixed_decimal_means(rating_lines: DataFrame) -> DataFrame:
    """Each movie's exact mean rating as text with one and with four decimals, half up."""
    stats = rating_stats(ingest_ratings(rating_lines).rows)
    out = with_fixed_decimal(stats, "sum_rating", "n_ratings", 1, "avg_1")
    out = with_fixed_decimal(out, "sum_rating", "n_ratings", 4, "avg_4")
    return out.select("movie_id", "avg_1", "avg_4")


def tagged_movie_ratings(movie_lines: DataFrame, rating_lines: DataFrame, tag: str = DEFAULT_TAG) -> DataFrame:
    """Tagged movies left-joined to their individual ratings on the id text."""
    movies = tagged_movies(ingest_movies(movie_lines).rows, tag)
    ratings = ingest_ratings(rating_lines).rows.select(
        "movie_id", F.col("line_id").alias("rating_line_id"), "rating"
    )
    return join_ratings(movies, ratings).select("movie_id", "title", "rating_line_id", "rating")


def late_rating_lines(rating_lines: DataFrame) -> DataFrame:
    """How far rating lines arrive behind the newest earlier timestamp, in whole days."""
    rows = ingest_ratings(rating_lines, with_timestamp=True).rows
    stamped = rows.where(is_int64(F.col("timestamp_text"))).select(
        "line_id", F.col("timestamp_text").try_cast("bigint").alias("ts")
    )
    with_prior = with_prior_max(stamped, "line_id", "ts", "prior_ts")
    lagging = with_prior.where(F.col("prior_ts") > F.col("ts"))
    days = F.floor((F.col("prior_ts") - F.col("ts")) / F.lit(86400)).cast("bigint")
    return count_by(lagging.select(days.alias("lag_days")), ["lag_days"])


def monthly_ratings(rating_lines: DataFrame) -> DataFrame:
    """Valid ratings per calendar month (UTC) of their Unix-seconds timestamp.

    Output: month ('YYYY-MM'), n_ratings, n_movies (distinct movie id texts, exact, from a
    per-(month, movie) pre-aggregation) and the exact mean rating. Lines whose timestamp
    is not an integer, or lies outside the years 1 to 9999, are left out.
    """
    rows = ingest_ratings(rating_lines, with_timestamp=True).rows
    day = F.floor(F.col("timestamp_text").try_cast("bigint") / 86400)
    stamped = rows.where(is_int64(F.col("timestamp_text")) & day.between(-719162, 2932896)).select(
        F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), day.cast("int")), "yyyy-MM").alias("month"),
        "movie_id",
        "rating",
    )
    per_movie = stamped.groupBy("month", "movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("rating").cast("bigint")).alias("s")
    )
    out = per_movie.groupBy("month").agg(
        F.sum("n").cast("bigint").alias("n_ratings"), F.count(F.lit(1)).alias("n_movies"), F.sum("s").alias("_s")
    )
    return out.select("month", "n_ratings", "n_movies", (F.col("_s") / F.col("n_ratings")).cast("double").alias("mean"))


def approx_distinct_raters(rating_lines: DataFrame, log2_size: int = 13) -> DataFrame:
    """Estimated distinct users per movie id, from HyperLogLog sketches.

    Sketches merge map-side and stay small and all but exact for movies with few ratings. At
    2^13 registers the relative error of the others is about 1%.
    """
    rows = ingest_ratings(rating_lines).rows
    return rows.groupBy("movie_id").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", log2_size)).cast("bigint").alias("raters"))


def rating_means_by_source(rating_lines: DataFrame, video_rows: DataFrame) -> DataFrame:
    """Row count and exact mean per movie id (source 'movie') and per video category ('video')."""
    movies = mean_by(ingest_ratings(rating_lines).rows, ["movie_id"], "rating").select(
        F.lit("movie").alias("source"), F.col("movie_id").alias("key"), "n", "mean"
    )
    videos = mean_by(video_rows, ["category"], "rate").select(
        F.lit("video").alias("source"), F.col("category").alias("key"), "n", "mean"
    )
    return movies.unionByName(videos)


_MR = with_ctes(MOVIES_CTE, RATINGS_CTE)
_R = with_ctes(RATINGS_CTE)
_STATS = "(SELECT movie_id, count(*) AS n, sum(rating) AS s FROM ratings_v GROUP BY movie_id)"

# DuckDB statement of the ten best-rated 'Fantasy' movies.
TOP_RATED_MOVIES_SQL = (
    _MR
    + f"""SELECT t.movie_id, t.title, coalesce({half_up('s', 'n', 1)}, 'NaN') AS avg_rating
FROM (SELECT movie_id, min(title) AS title FROM movies_v WHERE list_contains(genres, 'Fantasy') GROUP BY movie_id) t
LEFT JOIN {_STATS} r ON t.movie_id = r.movie_id
ORDER BY CAST(s AS DOUBLE) / n DESC NULLS LAST, t.movie_id LIMIT 10"""
)

# DuckDB statement of the ingested movie rows.
INGEST_MOVIES_SQL = with_ctes(MOVIES_CTE) + "SELECT line_id, movie_id, title, genres FROM movies_v"

# DuckDB statement of the ingested rating rows.
INGEST_RATINGS_SQL = _R + "SELECT line_id, user_id, movie_id, rating FROM ratings_v"

# DuckDB statement of valid rating rows per (movie id, user id).
COUNT_BY_SQL = _R + "SELECT movie_id, user_id, count(*) AS n FROM ratings_v GROUP BY movie_id, user_id"

# DuckDB statement of row count and mean per movie id and per video category.
MEAN_BY_SQL = (
    with_ctes(RATINGS_CTE, VIDEOS_CTE)
    + """SELECT 'movie' AS source, movie_id AS key, count(*) AS n, avg(rating) AS mean FROM ratings_v GROUP BY movie_id
UNION ALL
SELECT 'video' AS source, category AS key, count(*) AS n, avg(rate) AS mean FROM videos_v GROUP BY category"""
)

# DuckDB statement of the ten movie ids with the highest mean rating.
TOP_K_SQL = (
    _R
    + f"""SELECT movie_id, CAST(s AS DOUBLE) / n AS mean,
       CAST(row_number() OVER (ORDER BY CAST(s AS DOUBLE) / n DESC, movie_id) AS INTEGER) AS rank
FROM {_STATS} ORDER BY rank LIMIT 10"""
)

# DuckDB statement of each movie's mean rating with one and four decimals.
FIXED_DECIMAL_SQL = (
    _R + f"SELECT movie_id, {half_up('s', 'n', 1)} AS avg_1, {half_up('s', 'n', 4)} AS avg_4 FROM {_STATS}"
)

# DuckDB statement of 'Fantasy' movies left-joined to their ratings.
JOIN_RATINGS_SQL = (
    _MR
    + """SELECT t.movie_id, t.title, r.line_id AS rating_line_id, r.rating
FROM (SELECT movie_id, min(title) AS title FROM movies_v WHERE list_contains(genres, 'Fantasy') GROUP BY movie_id) t
LEFT JOIN ratings_v r ON t.movie_id = r.movie_id"""
)

# DuckDB statement of movie ids on several valid lines.
DUPLICATE_MOVIE_IDS_SQL = (
    with_ctes(MOVIES_CTE)
    + """SELECT movie_id, count(*) AS n_lines, count(DISTINCT title) AS n_titles,
       count(DISTINCT (title, genres)) AS n_variants
FROM movies_v GROUP BY movie_id HAVING count(*) >= 2"""
)

# DuckDB statement of ratings whose movie id names no movie.
ORPHAN_RATINGS_SQL = (
    _MR
    + """SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM ratings_v WHERE movie_id NOT IN (SELECT movie_id FROM movies_v) GROUP BY movie_id"""
)

# DuckDB statement of movies without a valid rating.
UNRATED_MOVIES_SQL = (
    _MR
    + """SELECT movie_id, min(title) AS title, bool_or(list_contains(genres, 'Fantasy')) AS tagged
FROM movies_v WHERE movie_id NOT IN (SELECT movie_id FROM ratings_v) GROUP BY movie_id"""
)

# DuckDB statement of every movie's title, genres and rating statistics.
MOVIE_RATING_STATS_SQL = (
    _MR
    + f"""SELECT m.movie_id, m.title, m.genres, coalesce(r.n, 0) AS n_ratings,
       CAST(coalesce(r.s, 0) AS BIGINT) AS sum_rating, CAST(r.s AS DOUBLE) / r.n AS mean
FROM (SELECT movie_id, min(title) AS title, list_sort(list_distinct(flatten(list(genres)))) AS genres
      FROM movies_v GROUP BY movie_id) m
LEFT JOIN {_STATS} r ON m.movie_id = r.movie_id"""
)

# DuckDB statement of mean rating and counts per genre.
GENRE_MEAN_RATINGS_SQL = (
    _MR
    + f"""SELECT g.genre, count(*) AS n_movies, CAST(coalesce(sum(r.n), 0) AS BIGINT) AS n_ratings,
       CAST(sum(r.s) AS DOUBLE) / nullif(sum(r.n), 0) AS mean
FROM (SELECT DISTINCT movie_id, unnest(genres) AS genre FROM movies_v) g
LEFT JOIN {_STATS} r ON g.movie_id = r.movie_id
GROUP BY g.genre"""
)

# DuckDB statement of the ten best-rated movies of every genre.
TOP_RATED_MOVIES_BY_GENRE_SQL = (
    _MR
    + f"""SELECT genre, CAST(rank AS INTEGER) AS rank, movie_id, title, avg_rating FROM (
  SELECT g.genre, g.movie_id, g.title, coalesce({half_up('s', 'n', 1)}, 'NaN') AS avg_rating,
         row_number() OVER (PARTITION BY g.genre ORDER BY CAST(s AS DOUBLE) / n DESC NULLS LAST, g.movie_id) AS rank
  FROM (SELECT genre, movie_id, min(title) AS title
        FROM (SELECT movie_id, title, unnest(genres) AS genre FROM movies_v) GROUP BY genre, movie_id) g
  LEFT JOIN {_STATS} r ON g.movie_id = r.movie_id)
WHERE rank <= 10"""
)

# DuckDB statement of the ten most-rated movie ids.
MOST_RATED_MOVIES_SQL = (
    _R
    + f"""SELECT movie_id, n AS n_ratings, CAST(n AS DOUBLE) / (SELECT count(*) FROM ratings_v) AS share,
       CAST(row_number() OVER (ORDER BY n DESC, movie_id) AS INTEGER) AS rank
FROM {_STATS} ORDER BY rank LIMIT 10"""
)

# DuckDB statement of ratings per movie id and rating value.
RATING_HISTOGRAM_SQL = _R + "SELECT movie_id, rating, count(*) AS n FROM ratings_v GROUP BY movie_id, rating"

# DuckDB statement of the ten most active users.
HEAVY_RATERS_SQL = (
    _R
    + """SELECT user_id, n_ratings, n_movies, CAST(rank AS INTEGER) AS rank FROM (
  SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
         row_number() OVER (ORDER BY count(*) DESC, user_id) AS rank
  FROM ratings_v GROUP BY user_id) WHERE rank <= 10"""
)

# DuckDB statement of rating lines per whole day behind the newest earlier timestamp.
LATE_RATING_LINES_SQL = (
    _R
    + """SELECT CAST(floor((prior - ts) / 86400) AS BIGINT) AS lag_days, count(*) AS n
FROM (SELECT ts, max(ts) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM (SELECT line_id, CAST(ts_text AS BIGINT) AS ts FROM ratings_v
            WHERE regexp_full_match(ts_text, '[+-]?[0-9]+') AND TRY_CAST(ts_text AS BIGINT) IS NOT NULL))
WHERE prior > ts GROUP BY 1"""
)

# DuckDB statement of ratings per calendar month of their timestamp.
MONTHLY_RATINGS_SQL = (
    _R
    + """SELECT strftime(make_timestamp(CAST(ts_text AS BIGINT) * 1000000), '%Y-%m') AS month, count(*) AS n_ratings,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean
FROM ratings_v WHERE regexp_full_match(ts_text, '[+-]?[0-9]+') AND TRY_CAST(ts_text AS BIGINT) IS NOT NULL
GROUP BY 1"""
)

# DuckDB statement of the genre list elements of every valid movie line.
EXPLODE_TAGS_SQL = (
    with_ctes(MOVIES_CTE)
    + """SELECT line_id, movie_id, CAST(generate_subscripts(genres, 1) AS INTEGER) AS pos, unnest(genres) AS genre
FROM movies_v"""
)

# DuckDB statement of valid movie lines tagged 'Fantasy'.
FILTER_BY_TAG_SQL = (
    with_ctes(MOVIES_CTE) + "SELECT line_id, movie_id, title FROM movies_v WHERE list_contains(genres, 'Fantasy')"
)
