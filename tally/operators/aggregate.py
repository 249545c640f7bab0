"""Grouped aggregations. Each runs as partial aggregation, one shuffle, final merge,
so a key holding a large share of the rows is combined map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], out: str = "n") -> DataFrame:
    """Rows per distinct key tuple, as ``keys..., out bigint``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))


def sum_by(df: DataFrame, keys: Sequence[str], measures: Mapping[str, str | Column]) -> DataFrame:
    """Several exact 64-bit integer sums over a composite key in one pass.

    ``measures`` maps each output name to its input column.
    """
    aggs = []
    for name, source in measures.items():
        c = F.col(source) if isinstance(source, str) else source
        aggs.append(F.sum(c.cast("bigint")).alias(name))
    return df.groupBy(*keys).agg(*aggs)


def mean_by(df: DataFrame, keys: Sequence[str], value: str, n: str = "n", mean: str = "mean") -> DataFrame:
    """Row count and unweighted mean of ``value`` per key; groups of one row are kept."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(n), F.avg(F.col(value).cast("double")).alias(mean)
    )
