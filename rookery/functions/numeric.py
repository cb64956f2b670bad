"""Numeric column helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def zero_if_missing(column: str) -> Column:
    """Replace null and NaN values with 0."""
    return expr(f"coalesce(nanvl(`{column}`, 0D), 0D)")


def is_missing(column: str) -> Column:
    """Return whether the value is null or NaN."""
    return expr(f"`{column}` IS NULL OR isnan(`{column}`)")


def rounded_sort_key(column: str, digits: int = 9) -> Column:
    """Return an integer sort key for positive numbers rounded to `digits` significant digits.

    Floating-point sums vary in their last bits with summation order. Sorting by this key lets
    mathematically equal scores tie, so that an explicit tie-breaker determines their order.
    """
    exponent = f"floor(log10({column}))"
    mantissa = f"floor({column} * pow(10, {digits - 1} - {exponent}) + 0.5D)"
    mantissas_per_decade = 9 * 10 ** (digits - 1)
    return expr(f"{exponent} * {mantissas_per_decade}L + {mantissa}")


def unit_hash(*expressions: str) -> Column:
    """Hash the given SQL expressions to a deterministic pseudorandom number in [0, 1)."""
    return expr(
        f"shiftrightunsigned(xxhash64({', '.join(expressions)}), 11) / {2**53}D"
    )


def deterministic_sum(expression: str) -> Column:
    """Sum small values in fixed point (resolution 2**-20), so row order cannot affect the sum."""
    return expr(f"sum(bigint(rint(({expression}) * {2**20}))) / {2**20}")


def id_bitmask(column: str, ids: Sequence[int]) -> Column:
    """Return a one-hot bitmask of the value's index in `ids` (at most 64), or 0 if it is absent."""
    position = (
        f"int(array_position(array({', '.join(f'{id_}L' for id_ in ids)}), {column}))"
    )
    return expr(f"if({position} = 0, 0L, shiftleft(1L, {position} - 1))")
