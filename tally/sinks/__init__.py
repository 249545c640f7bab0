"""Text sinks for reports: key-value, spaced and tuple line layouts."""

from tally.sinks.text import (
    key_value_lines,
    spaced_lines,
    tuple_lines,
    write_key_value,
    write_spaced,
    write_tuples,
)

__all__ = [
    "key_value_lines",
    "spaced_lines",
    "tuple_lines",
    "write_key_value",
    "write_spaced",
    "write_tuples",
]
