"""Column expressions shared by the operators (all JVM-side)."""

from sparkprep.functions.exprs import (
    NUMBER_PATTERN,
    col_of,
    is_finite,
    keyed_normal,
    keyed_uniform,
    parses_as_number,
    to_number,
)

__all__ = [
    "NUMBER_PATTERN",
    "col_of",
    "is_finite",
    "keyed_normal",
    "keyed_uniform",
    "parses_as_number",
    "to_number",
]
