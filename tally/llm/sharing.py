"""Helpers for jobs of several steps: stored intermediate tables and checked broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tally.session import fresh_folder

#: Rows of a few numbers each; at most about 40 MB.
BROADCAST_ROWS = 1_000_000


SMALL_BATCHES = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def small_batches(spark: SparkSession) -> None:
    """Hand whole texts to Python in batches of 1,000 rows and 8 MB at most, unless the cluster sets a size.

    A batch is held by the JVM and by Python at once, so its size decides what a task needs.
    """
    for name, size in SMALL_BATCHES.items():
        if spark.sparkContext.getConf().get(name, None) is None:
            spark.conf.set(name, size)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once under the shared folder and read back.

    Later steps read the files, so a lost executor costs the tasks that it ran and not
    everything before them.
    """
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for a broadcast join if it has at most ``max_rows`` rows, else unmarked.

    Counts ``df``, so it should be a stored table of narrow rows.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def bucket_bits(spark: SparkSession) -> int:
    """Hash buckets as a power of two: at least four for each shuffle partition.

    ``spark.sql.shuffle.partitions`` follows the input, and so do the buckets.
    """
    return (4 * int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()


def fold_of(column: str, folds: int):
    """Which of ``folds`` parts a row belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % folds
