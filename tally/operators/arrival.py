"""Order-dependent running values over a line table, without a global window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 20


def with_prior_max(df: DataFrame, order_col: str, value_col: str, out: str, chunk: int = DEFAULT_CHUNK) -> DataFrame:
    """Add ``out``: the largest ``value_col`` among rows with a smaller ``order_col``.

    Rows are cut into chunks of ``chunk`` consecutive order values. Within a chunk a
    running max is taken over a window of at most ``chunk`` rows; across chunks the
    per-chunk maxima (one row per chunk) give a prefix max that is joined back; that
    table is small and the adaptive planner broadcasts it when it is under the limit.
    No step holds more than one chunk of rows. Null for the first row.
    """
    keyed = df.withColumn("_chunk", F.floor(F.col(order_col) / F.lit(chunk)).cast("bigint"))
    in_chunk = Window.partitionBy("_chunk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = keyed.withColumn("_local_max", F.max(value_col).over(in_chunk))
    chunk_max = keyed.groupBy("_chunk").agg(F.max(value_col).alias("_chunk_max"))
    before = Window.orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = chunk_max.select("_chunk", F.max("_chunk_max").over(before).alias("_before"))
    joined = local.join(prefix, "_chunk", "left")
    return joined.withColumn(out, F.greatest("_before", "_local_max")).drop("_chunk", "_local_max", "_before")
