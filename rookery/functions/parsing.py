"""Field parsers for edge and topic lines. Results are identical with ANSI mode on or off."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, split, split_part, when

# On the JVM, \s matches only ASCII whitespace: codes 9 to 13 and 32. \z is used instead of $, which
# also matches before a final Unicode line separator. No pattern backtracks, so long lines are safe.
WHITESPACE_PATTERN = r"\s+"
TWO_TOKENS_PATTERN = r"\A\S*+\s++\S"
INTEGER = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def split_leading_tokens(line: Column) -> Column:
    """Split a line into its first two tokens and the remainder.

    Leading or trailing whitespace produces an empty token at that end.
    """
    return split(line, WHITESPACE_PATTERN, 3)


def has_two_tokens(line: Column) -> Column:
    """Return whether any non-whitespace character follows the first token."""
    return line.rlike(TWO_TOKENS_PATTERN)


def is_blank(line: Column) -> Column:
    return ~line.rlike(r"\S")


def tab_field(line: Column, position: int) -> Column:
    """Return the tab-separated field at the 1-based `position`, or an empty string if absent."""
    return split_part(line, lit("\t"), lit(position))


def parse_id(text: Column) -> Column:
    """Parse a 64-bit id (optional sign, ASCII digits) without trimming. Return null if invalid."""
    return when(text.rlike(INTEGER), text.try_cast("long"))


def parse_frequency(text: Column) -> Column:
    """Parse a number with an optional sign, decimal point and exponent. Return null if invalid."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
