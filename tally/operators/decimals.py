"""Fixed-decimal report columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tally.functions.numbers import half_up_text


def with_fixed_decimal(df: DataFrame, total: str, count: str, places: int, out: str, missing: str | None = None) -> DataFrame:
    """Add ``out``: total / count rounded half up to ``places`` decimals, as text.

    The mean is rendered from its exact sum and count. ``missing`` replaces the text of
    a group without rows (count 0 or null), e.g. 'NaN'.
    """
    text = half_up_text(F.col(total), F.col(count), places)
    if missing is not None:
        text = F.coalesce(text, F.lit(missing))
    return df.withColumn(out, text)
