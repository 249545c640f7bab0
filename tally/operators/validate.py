"""Fail-fast validation: stop a job on the first malformed record."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_valid(df: DataFrame, predicate: Column, message: str | Column) -> DataFrame:
    """Return ``df`` unchanged, but fail the job on a row where ``predicate`` is not true.

    ``message`` may be a Column, to name the failing row and rule in the error.

    The check is a filter whose condition raises, and it is marked non-deterministic so
    the optimizer can neither merge later filters into it nor push them below it: a
    row cannot be skipped before it has been checked, and the check is kept even when
    no output column depends on the checked fields.
    """
    text = F.lit(message) if isinstance(message, str) else message
    check = F.when(F.coalesce(predicate, F.lit(False)), F.lit(True)).otherwise(F.raise_error(text))
    barrier = F.spark_partition_id() >= 0
    return df.where(check & barrier)
