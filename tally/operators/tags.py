"""Operators on list-valued tag columns (a movie's genres)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_tags(df: DataFrame, col: str = "genres", out: str = "genre", pos: str | None = "pos") -> DataFrame:
    """One row per list element, keeping repeats and list order.

    ``pos`` (1-based position in the list) is added unless it is None. A row with an
    empty list gives no row. Runs as a Generate inside the scan's stage: no shuffle.
    """
    keep = [c for c in df.columns if c != col]
    if pos is None:
        return df.select(*keep, F.explode(col).alias(out))
    exploded = df.select(*keep, F.posexplode(col).alias("_pos0", out))
    return exploded.select(*keep, (F.col("_pos0") + 1).cast("int").alias(pos), out)


def filter_by_tag(df: DataFrame, tag: str = "Fantasy", col: str = "genres") -> DataFrame:
    """Keep rows whose list holds ``tag`` as a whole, case-sensitive element (once per row)."""
    return df.where(F.array_contains(F.col(col), F.lit(tag)))
