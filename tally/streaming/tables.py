"""Tables that a stream's batches keep current without writing them whole each time.

Batch N writes one part: its own sums, merged with the parts before it that together cover as many
batches, as a binary counter carries. After N batches at most log2(N) + 1 parts hold the table, and each row
is rewritten log2(N) times at most, so what is written follows the batches and not the table. A
batch that is run again writes the same part from the same inputs.

Parts that were merged, and results that were replaced, are deleted one batch later, when no batch needs
them again; those of an earlier run of the job stay.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _delete(spark: SparkSession, path: str) -> None:
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def _newest(spark: SparkSession, root: str) -> int:
    """The last batch in the folder names under ``root``; an error if there are none."""
    return max(int(re.search(r"batches=\d+-(\d+)/", path)[1]) for path in spark.read.parquet(root).inputFiles())


def parts_after(batch: int) -> list[tuple[int, int]]:
    """First and last batch of each part that holds the table after ``batch``, newest part first."""
    parts, end = [], batch + 1
    while end:
        width = end & -end
        parts.append((end - width, end - 1))
        end -= width
    return parts


@dataclass
class _Stored:
    """Folders under ``root``, named by the batches that they cover; ``made`` are those of this run."""

    root: str
    made: set[str] = field(default_factory=set, kw_only=True)

    def _path(self, first: int, last: int) -> str:
        return f"{self.root}/batches={first}-{last}"

    def _write(self, df: DataFrame, first: int, last: int) -> None:
        df.write.mode("overwrite").parquet(self._path(first, last))
        self.made.add(self._path(first, last))

    def _drop(self, spark: SparkSession, parts: list[tuple[int, int]]) -> None:
        for path in {self._path(*part) for part in parts} & self.made:
            _delete(spark, path)
            self.made.remove(path)


@dataclass
class SummedTable(_Stored):
    """A table with one row for each key, whose other columns are sums or maxima over all batches."""

    keys: list[str]
    sums: list[str]
    maxima: list[str] = field(default_factory=list)

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in self.sums], *[F.max(c).alias(c) for c in self.maxima])

    def add(self, delta: DataFrame, batch: int, keep: Column | None = None) -> None:
        """Add the sums of batch ``batch`` (from 0, without gaps), which has one row for each key.

        ``keep`` says which rows are still needed; others are dropped when parts are merged.
        """
        spark, (first, _) = delta.sparkSession, parts_after(batch)[0]
        old = [self._path(*part) for part in parts_after(batch - 1) if part[0] >= first]
        if old:
            delta = self._merged(spark.read.parquet(*old).unionByName(delta))
        self._write(delta if keep is None else delta.where(keep), first, batch)
        if batch > 0:
            self._drop(spark, [part for part in parts_after(batch - 2) if part not in parts_after(batch - 1)])

    def read(self, spark: SparkSession, batch: int | None = None) -> DataFrame:
        """The table after ``batch``, or after the newest one. A part that is missing is an error."""
        batch = _newest(spark, self.root) if batch is None else batch
        return self._merged(spark.read.parquet(*[self._path(*part) for part in parts_after(batch)]))


@dataclass
class ReplacedTable(_Stored):
    """A small result that each batch writes anew."""

    def write(self, df: DataFrame, batch: int) -> None:
        self._write(df, batch, batch)
        self._drop(df.sparkSession, [(batch - 2, batch - 2)])

    def read(self, spark: SparkSession, batch: int | None = None) -> DataFrame:
        """What ``batch``, or the newest one, wrote."""
        batch = _newest(spark, self.root) if batch is None else batch
        return spark.read.parquet(self._path(batch, batch))
