"""Shared pieces of the report plans."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.sources.ingest import Parsed


@dataclass(frozen=True)
class Report:
    """A report's rows and the malformed lines of its inputs.

    ``rejects`` has ``source, line_id, line, reason``; the job reports these lines
    instead of stopping on them.
    """

    rows: DataFrame
    rejects: DataFrame


def labelled_rejects(**parsed_by_source: Parsed) -> DataFrame:
    """Union of the set-aside lines of several inputs, each tagged with its source."""
    parts = [
        p.rejects.select(F.lit(source).alias("source"), "line_id", "line", "reason")
        for source, p in parsed_by_source.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def exact_mean(total: str, count: str):
    """total / count as a decimal with 18 decimals, null for an empty group.

    Used for ranking: two different means of integer ratings compare correctly far
    beyond double precision.
    """
    return F.when(
        F.col(count) > 0,
        F.col(total).cast("decimal(30,10)") / F.col(count).cast("decimal(20,0)"),
    )
