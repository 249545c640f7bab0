"""Scalar column expressions shared by the ingest jobs and reports."""

from tally.functions.text import (
    C0_CHARS,
    fields_keep_inner,
    fields_nonempty,
    field,
    is_decimal,
    is_int32,
    is_int64,
    trim_c0,
)
from tally.functions.dates import (
    NO_DATE_LABEL,
    WEEKDAY_LABELS,
    lenient_mdy_date,
    weekday_label,
    weekday_number,
)
from tally.functions.numbers import half_up_text

__all__ = [
    "C0_CHARS",
    "fields_keep_inner",
    "fields_nonempty",
    "field",
    "is_decimal",
    "is_int32",
    "is_int64",
    "trim_c0",
    "NO_DATE_LABEL",
    "WEEKDAY_LABELS",
    "lenient_mdy_date",
    "weekday_label",
    "weekday_number",
    "half_up_text",
]
