"""Mix documents of several sources to temperature weights.

A source with share s of all tokens gets a weight in proportion to s^t. The exponent t runs from
1 (shares as they are) down to 0 (all sources alike) and is searched for by bisection: the lowest one
that keeps every source within a number of repetitions, or the one that reaches an entropy.
The budget is the least at which no document is left out: the source that is
reduced most is read once, the others more often.

Documents lie in blocks by a hash of their ids. In each pass over a source its blocks come in a new order,
and the last pass stops at the block that fills the source's budget. ``place``
runs from 0 to 1 within every source alike, so blocks sorted by it keep the weights from start to end.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tally.llm.sharing import small_side, stored

BLOCKS = 256  # of each source
MOST_REPEATS = 2.0
PARTS, STEPS = 16, 6  # each step cuts the exponent's interval to a sixteenth


def _placed(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` with the source they count for and their block."""
    return docs.withColumns(
        {
            "_mix_source": F.coalesce(F.col("source").cast("string"), F.lit("")),
            "_mix_block": F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(BLOCKS)).cast("int"),
        }
    )


def _statistics(shares: DataFrame, exponents: list[float]) -> list[tuple[float, float]]:
    """(entropy in nats, repetitions of the most repeated source) at each exponent."""
    log = F.log("share")
    sums = []
    for t in exponents:
        power = F.pow("share", F.lit(t))
        sums += [F.sum(power), F.sum(power * log), F.max(F.pow("share", F.lit(t - 1))) / F.min(F.pow("share", F.lit(t - 1)))]
    row = shares.agg(*sums).first()
    return [(math.log(z) - t * zl / z, repeats) for t, z, zl, repeats in zip(exponents, row[::3], row[1::3], row[2::3])]


def find_exponent(shares: DataFrame, most_repeats: float = MOST_REPEATS, entropy: float | None = None) -> float:
    """The exponent for a table of positive token shares, within 16^-6.

    Both entropy and repetitions fall as it rises. With an ``entropy`` the highest exponent
    that still has it is taken, else the lowest with at most ``most_repeats``. A target that
    no exponent from 0 to 1 meets gives the nearer end.
    """
    low, high = 0.0, 1.0
    for _ in range(STEPS):
        grid = [low + (high - low) * i / PARTS for i in range(PARTS + 1)]
        found = _statistics(shares, grid)
        flat = [h >= entropy if entropy is not None else repeats > most_repeats for h, repeats in found]
        last = max((i for i, x in enumerate(flat) if x), default=-1)
        if last < 0 or last == PARTS:
            return grid[max(last, 0)]
        low, high = grid[last], grid[last + 1]
    return low if entropy is not None else high


def mixing_plan(docs: DataFrame, most_repeats: float = MOST_REPEATS, entropy: float | None = None, seed: int = 0) -> DataFrame:
    """(_mix_source, _mix_block, pass, place, weight): when each block is read, once for each pass."""
    tokens = F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("bigint")
    blocks = _placed(docs, seed).groupBy("_mix_source", "_mix_block").agg(F.sum(tokens).alias("tokens"))
    blocks = stored(blocks, "source-blocks")
    totals = blocks.groupBy("_mix_source").agg(F.sum("tokens").alias("total"), F.count("*").alias("n_blocks"))
    everything = totals.agg(F.sum("total")).first()[0] or 0
    shares = stored(totals.withColumn("share", F.col("total") / F.lit(max(everything, 1))), "source-shares")
    filled = shares.where("share > 0")
    if everything:
        t = find_exponent(filled, most_repeats, entropy)
        whole, least = filled.agg(F.sum(F.pow("share", F.lit(t))), F.min(F.pow("share", F.lit(t - 1)))).first()
    else:
        t, whole, least = 1.0, 1.0, 1.0
    power = lambda by: F.when(F.col("share") > 0, F.pow("share", F.lit(by)))
    sources = shares.select(
        "_mix_source",
        "total",
        "n_blocks",
        F.coalesce(power(t) / whole, F.lit(0.0)).alias("weight"),
        F.greatest(F.lit(1.0), F.coalesce(power(t - 1) / least, F.lit(1.0))).alias("passes"),
    )
    order = Window.partitionBy("_mix_source", "pass").orderBy(F.xxhash64(F.lit(seed), "_mix_source", "pass", "_mix_block"), "_mix_block")
    left = (F.col("passes") - F.col("pass")) * F.col("total")
    return (
        blocks.join(sources, "_mix_source")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.ceil("passes").cast("int") - 1)))
        .withColumn("before", F.sum("tokens").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens"))
        .withColumn("rank", F.row_number().over(order))
        .where((F.col("pass") + 1 <= F.col("passes")) | (F.col("before") + F.col("tokens") / 2 <= left))
        .select(
            "_mix_source",
            "_mix_block",
            "pass",
            F.least(F.lit(1.0), (F.col("pass") + (F.col("rank") - 0.5) / F.col("n_blocks")) / F.col("passes")).alias("place"),
            "weight",
        )
    )


def _plan(docs: DataFrame, **target) -> DataFrame:
    return small_side(stored(mixing_plan(docs, **target), "mixing-plan"))


def mix_sources(docs: DataFrame, **target) -> DataFrame:
    """The mixture as a reading list: a row for every time that a document is read.

    Columns: doc_id, source, pass (from 0), block, place (0 to 1, sort by it to read) and weight (of the
    source). ``target``: ``most_repeats`` (2), or ``entropy`` in nats; ``seed``. Every row of
    ``docs`` is read at least once. Null and empty sources count as one source; null and empty
    texts have no tokens and follow their block. An empty table gives no rows.
    """
    docs = docs.select("doc_id", "source", "text")
    return _placed(docs, target.get("seed", 0)).join(_plan(docs, **target), ["_mix_source", "_mix_block"]).select(
        F.col("doc_id").cast("bigint"), "source", "pass", F.col("_mix_block").alias("block"), "place", "weight"
    )


def repeat_sources(docs: DataFrame, **target) -> DataFrame:
    """``docs`` with each row as often as the mixture reads it; the columns stay as they are."""
    times = _plan(docs, **target).select("_mix_source", "_mix_block")
    return _placed(docs, target.get("seed", 0)).join(times, ["_mix_source", "_mix_block"]).select(docs.columns)


def mix_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reading list of all ``documents`` of a folder with no source repeated more than twice."""
    return mix_sources(spark.read.parquet(f"{data_dir}/documents.parquet"))
