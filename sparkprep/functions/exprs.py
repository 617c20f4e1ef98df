"""Small column expressions: name quoting, number parsing, finiteness and
repeatable random draws from keyed hashes."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ASCII decimal number: optional sign, digits with an optional fraction or
# a fraction alone, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def col_of(name: str) -> Column:
    """A column by its exact name, safe for dots, spaces and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def parses_as_number(c: Column) -> Column:
    """True when the text, trimmed of spaces, is an ASCII decimal number."""
    return F.coalesce(F.trim(c).rlike(NUMBER_PATTERN), F.lit(False))


def to_number(c: Column) -> Column:
    """The text as a double when it parses as a number, else NULL."""
    return F.when(parses_as_number(c), F.trim(c).try_cast("double"))


def is_finite(c: Column) -> Column:
    """True for a value that is not NULL, NaN or infinite."""
    return (c.isNotNull() & ~F.isnan(c)
            & (c != F.lit(float("inf"))) & (c != F.lit(float("-inf"))))


def keyed_uniform(seed: int | str | Column, *parts: Column | str) -> Column:
    """A uniform draw in (0, 1) that depends only on the seed and the parts.

    The first 13 hex digits of md5("seed:part1:part2...") give a 52-bit
    integer h; the draw is (h + 0.5) / 2^52. Unlike ``rand(seed)`` it does not
    change with partitioning or row order.
    """
    first = seed.cast("string") if isinstance(seed, Column) else F.lit(str(seed))
    pieces = [first] + [F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts]
    h = F.conv(F.substring(F.md5(F.concat_ws(":", *pieces)), 1, 13), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(float(2 ** 52))


def keyed_normal(seed: int | str | Column, *parts: Column | str) -> Column:
    """A standard normal draw by Box-Muller over two keyed uniform draws."""
    u1 = keyed_uniform(seed, *parts, "u1")
    u2 = keyed_uniform(seed, *parts, "u2")
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
