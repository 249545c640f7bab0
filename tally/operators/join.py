"""Equi-join of movies to their ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_ratings(movies: DataFrame, ratings: DataFrame, on: str = "movie_id", ratings_unique: bool = False) -> DataFrame:
    """Left outer equi-join on the id text: unrated movies stay, other ratings go.

    ``movies`` must hold one row per id, so ratings are never multiplied.

    With ``ratings_unique`` (ratings already aggregated per id) this is a plain left
    join of two tables hash-partitioned on the id. Otherwise one id may hold a large
    share of the rating rows, and a left outer join cannot split its inner side when
    a key is skewed. The join is then written as an inner join, whose skewed
    partitions adaptive execution can split on either side, plus the movies that match
    no rating id (an anti join against the distinct rating ids, which are combined
    map-side) with null rating columns.
    """
    if ratings_unique:
        return movies.join(ratings, on=on, how="left")
    matched = movies.join(ratings, on=on, how="inner")
    rating_ids = ratings.select(on).distinct()
    unmatched = movies.join(rating_ids, on=on, how="left_anti")
    for name, dtype in ratings.dtypes:
        if name != on:
            unmatched = unmatched.withColumn(name, F.lit(None).cast(dtype))
    return matched.unionByName(unmatched)
