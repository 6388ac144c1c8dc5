"""Tolerant number parsing for spreadsheet text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.functions.text import col, strip

# A plain number: optional sign, digits with an optional fraction (or a dot and digits), an optional
# exponent, or inf / infinity; case-insensitive. Currency, percent signs, separators, NaN, hex and
# type suffixes such as 1d do not match.
NUMBER_PATTERN = r"(?i)^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|inf(inity)?)$"

# An optionally signed run of digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# The same two up to the very end of the text, where ``$`` would let a line break follow.
BARE_NUMBER, BARE_INTEGER = (p.removesuffix("$") + r"\z" for p in (NUMBER_PATTERN, INTEGER_PATTERN))

# Exact decimal form used for integer checks: wide enough for every 64-bit integer, and exact where a
# double would round beyond 2^53.
EXACT = "decimal(38,18)"


def number_text(c: str | Column) -> Column:
    """The stripped text when it is a plain number, else the empty string (null stays null).

    One pattern match both tests and extracts, so the cleaned text is computed once per cell.
    """
    return F.regexp_extract(strip(c), NUMBER_PATTERN, 0)


def parse_number(c: str | Column) -> Column:
    """Double value of the text after stripping outer white space; null unless it is a plain number."""
    return number_text(c).try_cast("double")


def is_finite(d: Column) -> Column:
    return ~F.isnan(d) & (F.abs(d) != F.lit(float("inf")))


def is_whole(d: Column) -> Column:
    """True for a finite double without a fractional part."""
    return is_finite(d) & ((d % F.lit(1.0)) == F.lit(0.0))


def fits_bigint(c: str | Column) -> Column:
    """For a value that parses: is it a whole number inside the 64-bit range? (null when it does not parse)."""
    exact = number_text(c).try_cast(EXACT)
    # The double shows fractions below the last digit that the decimal keeps.
    finite = F.when(exact.isNotNull(), (exact.try_cast("bigint") == exact) & is_whole(parse_number(c)))
    return F.when(parse_number(c).isNotNull(), F.coalesce(finite, F.lit(False)))


def parse_integer(c: str | Column) -> Column:
    """64-bit integer value of a whole number in any plain spelling (``6``, ``6.0``, ``1.242e+04``).

    Meant for columns already known to hold only whole numbers; a fraction would be truncated.
    """
    return number_text(c).try_cast(EXACT).try_cast("bigint")


def read_number(v: Column) -> Column:
    """:func:`parse_number`, faster where most texts are plain numbers as they stand: those are cast without stripping."""
    return F.when(v.rlike(BARE_NUMBER), v.try_cast("double")).when(v.isNotNull(), parse_number(v))


def read_integer(v: Column) -> Column:
    """:func:`parse_integer`, faster where most texts are plain digits."""
    return F.when(v.rlike(BARE_INTEGER), v.try_cast("bigint")).when(v.isNotNull(), parse_integer(v))


def finite_or_null(c: str | Column) -> Column:
    """The double value when it is finite, else null; used by aggregates that skip infinities."""
    d = col(c)
    return F.when(is_finite(d), d)
