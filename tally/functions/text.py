"""Field splitting, trimming and number checks for delimited text lines.

All helpers return Spark Columns built from built-in functions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020: the set stripped from both ends of numeric and id fields.
C0_CHARS = "".join(chr(code) for code in range(0x21))

# An integer: optional sign and ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# A decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_c0(c: Column | str) -> Column:
    """Strip characters U+0000 to U+0020 from both ends (``trim`` alone keeps tabs)."""
    return F.trim(_col(c), F.lit(C0_CHARS))


# Regex metacharacters; a one-character delimiter among them is escaped with a backslash.
_REGEX_META = ".$|()[{^?*+\\"
# Stand-in for a multi-character delimiter, so the split runs on one character.
_PLACEHOLDER = "\u0001"


def split_literal(c: Column | str, delimiter: str, limit: int = -1) -> Column:
    """Split on a literal delimiter, left to right without overlap, keeping empty fields.

    Spark's split compiles its regex for every row unless the pattern is one plain
    character or a backslash-escaped one. A one-character delimiter is passed in that
    form; a longer one is first replaced, left to right, by a control character, and
    lines already holding that character take the general regex path.
    """
    c = _col(c)
    if len(delimiter) == 1:
        pattern = "\\" + delimiter if delimiter in _REGEX_META else delimiter
        return F.split(c, pattern, limit)
    quoted = "".join("\\" + ch if ch in _REGEX_META else ch for ch in delimiter)
    fast = F.split(F.replace(c, F.lit(delimiter), F.lit(_PLACEHOLDER)), _PLACEHOLDER, limit)
    return F.when(F.instr(c, _PLACEHOLDER) == 0, fast).otherwise(F.split(c, quoted, limit))


def fields_nonempty(c: Column | str, delimiter: str) -> Column:
    """Split on a literal delimiter, left to right without overlap, and drop every empty field."""
    return F.array_remove(split_literal(c, delimiter), "")


def fields_keep_inner(c: Column | str, delimiter: str) -> Column:
    """Split keeping leading and inner empty fields but dropping trailing empty ones.

    An input made only of delimiters gives an empty array, as does the empty string.
    """
    parts = split_literal(c, delimiter)
    last_filled = F.coalesce(
        F.array_max(F.transform(parts, lambda x, i: F.when(x != "", i).otherwise(F.lit(-1)))),
        F.lit(-1),
    )
    return F.slice(parts, F.lit(1), last_filled + 1)


def field(parts: Column, position: int) -> Column:
    """1-based field of an array (negative counts from the end); null when absent."""
    return F.try_element_at(parts, F.lit(position))


def is_int32(c: Column | str) -> Column:
    """True when the text is an integer of optional sign and ASCII digits within 32 bits."""
    c = _col(c)
    return F.coalesce(c.rlike(INTEGER_PATTERN) & c.try_cast("int").isNotNull(), F.lit(False))


def is_int64(c: Column | str) -> Column:
    """True when the text is an integer of optional sign and ASCII digits within 64 bits."""
    c = _col(c)
    return F.coalesce(c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull(), F.lit(False))


def is_decimal(c: Column | str) -> Column:
    """True when the text is a decimal number (sign, digits, fraction, exponent)."""
    c = _col(c)
    return F.coalesce(c.rlike(DECIMAL_PATTERN) & c.try_cast("double").isNotNull(), F.lit(False))
