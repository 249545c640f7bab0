"""Daily trip totals that are final once a day is closed, with an allowance for late lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tally.operators.calendar import with_date
from tally.sources.ingest import ingest_trips
from tally.streaming.incremental import _start, line_stream
from tally.streaming.tables import ReplacedTable, SummedTable

DEFAULT_LATENESS_DAYS = 30
#: The share of a batch's lines whose dates are believed when the clock moves on.
BELIEVED = 0.99
SUMS = ["n_lines", "trips", "active_vehicles"]


def _tables(state_dir: str) -> tuple[SummedTable, ReplacedTable]:
    return SummedTable(f"{state_dir}/table", ["day", "base"], SUMS), ReplacedTable(f"{state_dir}/clock")


def _not_before(day: int | None) -> Column:
    return F.lit(True) if day is None else F.unix_date("day") >= day


def open_days(spark: SparkSession, state_dir: str) -> DataFrame:
    """Totals so far of the days that ``daily_trips_stream`` hasn't closed."""
    table, clock = _tables(state_dir)
    return table.read(spark).where(_not_before(clock.read(spark).first()["closed_before"]))


def _totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day", "base").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.col("trips").cast("bigint")).alias("trips"),
        F.sum(F.col("active_vehicles").cast("bigint")).alias("active_vehicles"),
    )


def _reached(totals: DataFrame) -> int | None:
    """The first day, as a number, up to which the believed share of the lines lies; none without lines."""
    days = totals.groupBy("day").agg(F.sum("n_lines").alias("n"))
    # One row for each day goes through the windows.
    days = days.select("day", F.sum("n").over(Window.orderBy("day")).alias("so_far"), F.sum("n").over(Window.partitionBy()).alias("all"))
    return days.where(F.col("so_far") >= BELIEVED * F.col("all")).agg(F.min(F.unix_date("day")).alias("d")).first()["d"]


def daily_trips_stream(
    spark: SparkSession,
    source_dir: str,
    state_dir: str,
    lateness_days: int = DEFAULT_LATENESS_DAYS,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    """Daily trip totals per base by event date; a day's rows appear once it is closed.

    After each batch the clock moves to the date that 99% of the batch's lines don't exceed, less
    ``lateness_days``, if that is later. Days before it are closed. A few lines with stray
    future dates, such as a 13th month, thus close nothing. Tables under ``state_dir``:
    ``result`` (closed days), ``table`` (sums of each day, read by ``open_days``), ``late`` (totals of
    lines for days that were closed already), ``arrived`` (sums of the newest batch) and ``clock``. Every
    line with a readable date counts in exactly one of closed, open and late days.
    """
    table, clock = _tables(state_dir)
    arrived = ReplacedTable(f"{state_dir}/arrived")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # The lines are parsed once; all below reads a row for each day and base.
        arrived.write(_totals(with_date(ingest_trips(batch).rows).where(F.col("day").isNotNull())), batch_id)
        totals = arrived.read(spark, batch_id)
        closed = clock.read(spark, batch_id - 1).first()["closed_before"] if batch_id else None
        reached = _reached(totals)
        reached = None if reached is None else reached - int(lateness_days)
        now = max((d for d in (closed, reached) if d is not None), default=None)

        still_open = _not_before(closed)
        totals.where(~still_open).write.mode("overwrite").parquet(f"{state_dir}/late/batch={batch_id}")
        table.add(totals.where(still_open), batch_id, keep=still_open)
        done = F.lit(False) if now is None else F.unix_date("day") < now
        closing = table.read(spark, batch_id).where(still_open & done)
        closing.write.mode("overwrite").parquet(f"{state_dir}/result/batch={batch_id}")
        clock.write(spark.range(1).select(F.lit(now).cast("int").alias("closed_before")), batch_id)

    return _start(line_stream(spark, source_dir, files_per_batch), state_dir, on_batch, available_now)
