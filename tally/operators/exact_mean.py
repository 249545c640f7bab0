"""Exact means of decimal numbers as they are written, whatever their number of digits.

A written number is cut into pieces of up to PIECE digits, each an integer at a decimal place. Pieces
are summed for each key and place, so sums never round, combine before the shuffle and can be merged with
those of other rows. Only the few sums of each key are put together in Python, with integers
of any length.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.operators.rank import check_k

PIECE = 15
#: Places of infinite numbers, which have no digits; their totals count them.
UP, DOWN = 2**31 - 1, -(2**31)
TOTAL = "decimal(38,0)"
_SUM = pa.struct([("place", pa.int32()), ("total", pa.decimal128(38, 0))])
_PARTS = pa.schema([("key", pa.string()), ("n", pa.int64()), ("parts", pa.list_(_SUM))])
_RANKED = pa.schema([("key", pa.string()), ("mean", pa.string()), ("rank", pa.int32())])


def written_pieces(text: Column, value: Column) -> Column:
    """Pieces (place, digits) that add up to the decimal number ``text``: each is digits / 10^place.

    ``value`` is the same number as a double. It decides which exponents are infinite or zero.
    """
    piece = lambda place, digits: F.struct(place.cast("int").alias("place"), digits.cast("bigint").alias("digits"))
    decimals = lambda t: F.when(F.instr(t, ".") > 0, F.length(t) - F.instr(t, ".")).otherwise(0)
    short = (F.length(text) <= PIECE) & ~text.contains("e") & ~text.contains("E")

    mantissa = F.regexp_extract(text, "^[^eE]*", 0)
    exponent = F.coalesce(F.regexp_extract(text, "[eE](.*)$", 1).try_cast("int"), F.lit(0))
    digits = F.regexp_replace(mantissa, "[^0-9]", "")
    sign = F.when(text.startswith("-"), -1).otherwise(1)

    def cut(i: Column) -> Column:
        behind = F.greatest(F.length(digits) - (i + 1) * PIECE, F.lit(0))
        return piece(decimals(mantissa) - exponent - behind, F.substr(digits, i * PIECE + 1, F.lit(PIECE)).try_cast("bigint") * sign)

    long = F.transform(F.sequence(F.lit(0), F.floor((F.length(digits) - 1) / PIECE).cast("int")), cut)
    return (
        F.when(value == 0, F.array(piece(F.lit(0), F.lit(0))))
        .when(short, F.array(piece(decimals(text), F.replace(text, F.lit("."), F.lit("")).try_cast("bigint"))))
        .when(F.abs(value) == float("inf"), F.array(piece(F.when(value > 0, UP).otherwise(DOWN), F.lit(1))))
        .otherwise(long)
    )


def sum_written(df: DataFrame, key: str, text: str, value: str) -> DataFrame:
    """Exact sums of written numbers: key, place, n (numbers counted at this place) and total.

    Sums of several tables are merged by adding n and total for each key and place.
    """
    pieces = df.select(key, F.posexplode(written_pieces(F.col(text), F.col(value))).alias("at", "piece"))
    return pieces.groupBy(key, F.col("piece.place").alias("place")).agg(
        F.count(F.when(F.col("at") == 0, 1)).alias("n"),
        F.sum(F.col("piece.digits").cast("decimal(28,0)")).cast(TOTAL).alias("total"),
    )


def _mean(n: int, sums: list[dict]) -> tuple[int, Fraction]:
    """(class, mean): NaN is below negative infinity, finite means and infinity, in that order."""
    places = {s["place"] for s in sums}
    if UP in places or DOWN in places:
        return (0 if {UP, DOWN} <= places else 3 if UP in places else 1), Fraction(0)
    return 2, sum((int(s["total"]) * Fraction(10) ** -s["place"] for s in sums), Fraction(0)) / n


def _text(kind: int, mean: Fraction, decimals: int) -> str:
    """The mean rounded half away from zero, with ``decimals`` decimals."""
    if kind != 2:
        return {0: "NaN", 1: "-Infinity", 3: "Infinity"}[kind]
    units = (2 * 10**decimals * abs(mean.numerator) + mean.denominator) // (2 * mean.denominator)
    digits = str(units).zfill(decimals + 1)
    point = len(digits) - decimals
    return ("-" if mean < 0 else "") + digits[:point] + "." * (decimals > 0) + digits[point:]


def top_means(sums: DataFrame, key: str, k: int, out: str = "mean", decimals: int = 4) -> DataFrame:
    """The K keys of the highest exact means of a ``sum_written`` table: key, ``out`` (text) and rank.

    Ranks follow the unrounded means, ties go to the smaller key. A mean is infinite if a number is, and 'NaN',
    ranked last, if there are infinite ones of both signs. Every task keeps K keys, and one task ranks those.
    """
    check_k(k)
    parts = F.collect_list(F.struct("place", "total")).alias("parts")  # a few places for each key
    by_key = sums.groupBy(F.col(key).alias("key")).agg(F.sum("n").alias("n"), parts)

    def best(batches: Iterator[pa.RecordBatch]) -> list[tuple]:
        rows = (r for batch in batches for r in batch.to_pylist())
        scored = ((*_mean(r["n"], r["parts"]), r) for r in rows)
        return heapq.nsmallest(k, scored, key=lambda s: (-s[0], -s[1], s[2]["key"]))

    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pylist([row for _, _, row in best(batches)], _PARTS)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [{"key": r["key"], "mean": _text(kind, mean, decimals), "rank": i} for i, (kind, mean, r) in enumerate(best(batches), 1)]
        yield pa.RecordBatch.from_pylist(rows, _RANKED)

    few = by_key.mapInArrow(shorten, by_key.schema).repartition(1)
    return few.mapInArrow(rank, "key string, mean string, rank int").toDF(key, out, "rank")
