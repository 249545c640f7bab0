"""Report writers. Each renders rows to one text column and writes it with
``DataFrameWriter.text``; ``mode`` is 'overwrite' (replace an earlier output) or
'errorifexists' (refuse and keep it). An earlier report is only replaced once all lines of the new one are
computed and stored in the shared folder, so a job that fails on its way there leaves it as it was.

With ``order`` the rows are range-partitioned and sorted, so reading the part files in name order gives the
report order. ``single_file`` is for bounded reports (top-K), which are written by one task.

A null part is written as an empty string, so every line has the same layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tally.session import shared_root

WRITE_MODES = ("overwrite", "errorifexists")


def _text(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(""))


def _joined(cols: Sequence[str | Column], sep: str) -> Column:
    return F.concat_ws(sep, *[_text(c) for c in cols])


def key_value_lines(df: DataFrame, keys: Sequence[str], values: Sequence[str]) -> Column:
    """Comma-joined keys, a TAB, comma-joined values."""
    return F.concat(_joined(keys, ","), F.lit("\t"), _joined(values, ","))


def spaced_lines(df: DataFrame, cols: Sequence[str]) -> Column:
    """Columns joined by one space."""
    return _joined(cols, " ")


def tuple_lines(df: DataFrame, cols: Sequence[str]) -> Column:
    """'(' + comma-joined columns + ')'; values are written unchanged."""
    return F.concat(F.lit("("), _joined(cols, ","), F.lit(")"))


def write_key_value(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    path: str,
    mode: str = "overwrite",
    order: Sequence[Column] | None = None,
    single_file: bool = False,
) -> None:
    """Write 'k1,k2<TAB>v1,v2' lines, sorted by ``order`` (sort expressions) if given."""
    _write_rendered(df, key_value_lines(df, keys, values), path, mode, order, single_file)


def write_spaced(
    df: DataFrame,
    cols: Sequence[str],
    path: str,
    mode: str = "overwrite",
    order: Sequence[Column] | None = None,
    single_file: bool = False,
) -> None:
    """Write 'label score' lines, one space and no TAB."""
    _write_rendered(df, spaced_lines(df, cols), path, mode, order, single_file)


def write_tuples(df: DataFrame, cols: Sequence[str], path: str, mode: str = "errorifexists") -> None:
    """Write '(a,b,...)' lines in any order and any number of files."""
    _write_rendered(df, tuple_lines(df, cols), path, mode, None, False)


def _write_rendered(df: DataFrame, line: Column, path: str, mode: str, order, single_file: bool) -> None:
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}, got {mode!r}")
    out = df.orderBy(*order) if order else df
    out = out.select(line.alias("value"))
    if single_file:
        out = out.coalesce(1)
    if mode == "overwrite":  # Spark deletes the earlier report before it computes the first line
        shared_root(df.sparkSession)
        out = out.checkpoint()
    out.write.mode(mode).text(path)
