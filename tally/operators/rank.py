"""Bounded rankings (top-K) and dense report positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tally.session import shared_root


def check_k(k) -> int:
    """Validate a top-K size: an integer of at least 1."""
    if isinstance(k, bool) or not isinstance(k, int):
        raise ValueError(f"K must be an integer of at least 1, got {k!r}")
    if k < 1:
        raise ValueError(f"K must be at least 1, got {k}")
    return k


def _ranking(score: str, tie_key: str | Sequence[str]) -> list[Column]:
    ties = [tie_key] if isinstance(tie_key, str) else list(tie_key)
    return [F.col(score).desc_nulls_last(), *[F.col(t).asc() for t in ties]]


def top_k(df: DataFrame, score: str, k: int, tie_key: str | Sequence[str], rank: str | None = "rank") -> DataFrame:
    """The K rows with the highest ``score`` (nulls last), ties to the smaller tie key.

    Planned as TakeOrderedAndProject: every task keeps its own K best rows and only
    those reach the final merge, so the data is never globally sorted. ``rank``
    (1 = best) is numbered over those K rows only.
    """
    check_k(k)
    order = _ranking(score, tie_key)
    best = df.orderBy(*order).limit(k)
    if rank is None:
        return best
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame,
    group: str | Sequence[str],
    score: str,
    k: int,
    tie_key: str | Sequence[str],
    rank: str = "rank",
) -> DataFrame:
    """The K best rows of every group, ranked like :func:`top_k`.

    ``row_number() <= K`` lets the optimizer insert a partial group limit before the
    shuffle, so each task forwards at most K rows per group: a large group never
    reaches one task whole.
    """
    check_k(k)
    groups = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*groups).orderBy(*_ranking(score, tie_key))
    ranked = df.withColumn(rank, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank) <= k)


def report_positions(df: DataFrame, order: Sequence[Column], out: str = "pos") -> DataFrame:
    """Add the dense 1-based position of every row in ``order`` without a global window.

    The rows are range-partitioned on the order; each row gets its number within its
    partition plus the row count of all earlier partitions. Only one row per partition (the
    counts) is combined across partitions. The partitioned rows are checkpointed, as a second
    evaluation could choose other boundaries than the first.
    """
    shared_root(df.sparkSession)
    ordered = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    local = ordered.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    counts = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    # One row per partition, so the offsets are broadcast.
    placed = local.join(F.broadcast(offsets), "_part")
    return placed.withColumn(out, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_part", "_local", "_offset"
    )
