"""Exact half-up rendering of means as fixed-decimal text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Sums are carried with 10 decimals and at most 20 integer digits, so the scaled
# numerator of a four-decimal rendering stays within 38 digits and is exact.
SUM_TYPE = DecimalType(30, 10)
COUNT_TYPE = DecimalType(20, 0)


def half_up_text(total: Column, count: Column, places: int) -> Column:
    """Render total / count rounded half away from zero with exactly ``places`` decimals.

    The rounding acts on the exact rational total / count, not on a binary double:
    q = floor((2 * 10^places * |total| + count) / (2 * count)) is the rounded value
    scaled by 10^places, computed with exact decimal remainder arithmetic. Null when
    count is 0 or null. A negative mean keeps its sign even when it rounds to zero,
    as printf-style formatting does.
    """
    scale = 10**places
    exact = total.cast(SUM_TYPE)
    n = count.cast(COUNT_TYPE)
    numerator = F.abs(exact) * F.lit(2 * scale) + n
    denominator = n * F.lit(2)
    q = ((numerator - numerator % denominator) / denominator).cast("bigint")
    whole = F.floor(q / F.lit(scale)).cast("bigint").cast("string")
    sign = F.when(exact < 0, F.lit("-")).otherwise(F.lit(""))
    if places > 0:
        frac = F.lpad((q % F.lit(scale)).cast("string"), places, "0")
        text = F.concat(sign, whole, F.lit("."), frac)
    else:
        text = F.concat(sign, whole)
    return F.when(count > 0, text)
