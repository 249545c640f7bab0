"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.llm.sharing import stored


def _to_smallest(links: DataFrame, only_larger: bool) -> DataFrame:
    """Link every neighbour of ``u`` to the smallest node among ``u`` and its neighbours.

    The minimum is combined before its shuffle and joined back, so a node with very many
    neighbours is never gathered into one task.
    """
    smallest = links.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
    moved = links.join(smallest, "u")
    if only_larger:
        moved = moved.where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    else:
        moved = moved.select(F.explode(F.array("u", "v")).alias("u"), F.col("low").alias("v"))
    return moved.where("u <> v").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node it reaches.

    Links count in both directions; a link to itself or with a null end counts for nothing.
    Each step is stored, and the number of steps grows with the logarithm of the longest path.
    """
    high, low = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    links = stored(links.where("a <> b").select(high, low).distinct(), "links")
    seen = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        links = stored(_to_smallest(_to_smallest(both, True), False), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    roots = links.select(F.col("v").alias("node")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )
