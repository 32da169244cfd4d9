"""Strict decimal parsing, and round-trip formatting of doubles without scientific notation."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's cast also accepts "NaN", "1d" and hexadecimal. Allowing only these characters restricts it to decimals.
DECIMAL_CHARACTERS = "0123456789+-.eE"

# The range of magnitudes that Spark formats without scientific notation.
PLAIN_NOTATION_MIN = 1e-3
PLAIN_NOTATION_MAX = 1e7

# Enough significant digits to round-trip any double.
MAX_SIGNIFICANT_DIGITS = 17


def parse_decimal(text: Column, padding: str = " ") -> Column:
    """Parse a finite decimal number, ignoring surrounding ``padding`` characters. Return null for invalid input."""
    allowed_chars = DECIMAL_CHARACTERS.replace("-", r"\-")
    is_well_formed = text.rlike(rf"\A[{padding}]*+[{allowed_chars}]++[{padding}]*+\z")
    # Modulo infinity preserves finite values and turns overflow into NaN. An explicit check would parse the text again.
    return F.nanvl(
        F.when(is_well_formed, text.try_cast("double")) % math.inf, F.lit(None)
    )


def add_pushdown_barrier(**columns: Column) -> Column:
    """Wrap columns in a generator so they are evaluated once per row, regardless of downstream filters.

    Predicate pushdown inlines an expression into every pushed filter, but filters on a generator's output stay above it.
    """
    return F.inline(
        F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
    )


def format_plain_decimals(sorted_values: Column, separator: str) -> Column:
    """Format an ascending array of doubles with ``plain_decimal`` and join the results with ``separator``."""
    all_plain = (F.get(sorted_values, 0) >= PLAIN_NOTATION_MIN) & (
        F.try_element_at(sorted_values, F.lit(-1)) < PLAIN_NOTATION_MAX
    )
    formatted = F.when(all_plain, sorted_values.cast("array<string>")).otherwise(
        F.transform(sorted_values, plain_decimal)
    )
    return F.array_join(formatted, separator)


def plain_decimal(value: Column) -> Column:
    """Format a finite double as its shortest round-trip decimal, with at least one decimal place and no exponent."""
    magnitude = F.abs(value)
    has_exponent = (magnitude >= PLAIN_NOTATION_MAX) | (
        (magnitude < PLAIN_NOTATION_MIN) & (magnitude > 0)
    )
    # At these magnitudes Java sometimes prints more digits than needed, so try every precision.
    formats = F.lit([f"%.{precision}E" for precision in range(MAX_SIGNIFICANT_DIGITS)])
    candidates = F.transform(formats, lambda fmt: F.printf(fmt, magnitude))
    round_trip_matches = F.filter(
        candidates, lambda text: text.cast("double") == magnitude
    )
    shortest = F.get(F.transform(round_trip_matches, _expand_scientific_notation), 0)
    sign = F.when(value < 0, "-").otherwise("")
    return F.when(has_exponent, F.concat(sign, shortest)).otherwise(
        value.cast("string")
    )


def _expand_scientific_notation(text: Column) -> Column:
    """Convert to plain notation, e.g. ``1.25E+07`` to ``12500000.0`` and ``1.25E-04`` to ``0.000125``."""
    digits = F.regexp_replace(text, r"\.|E.*", "")
    point_pos = F.substring_index(text, "E", -1).cast("int") + 1
    padded = F.rpad(digits, F.greatest(F.length(digits), point_pos + 1), "0")
    with_integer_part = F.concat(
        F.left(padded, point_pos), F.lit("."), F.substr(padded, point_pos + 1)
    )
    return F.when(point_pos > 0, with_integer_part).otherwise(
        F.concat(F.lit("0."), F.repeat(F.lit("0"), -point_pos), digits)
    )
