"""Integer arithmetic with exact rounding, avoiding floating-point errors on ties."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncated_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide and truncate toward zero. Return null if the divisor is zero."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend, F.when(divisor != 0, divisor))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide and round down. The divisor must be positive."""
    return truncated_div(dividend - F.pmod(dividend, F.lit(divisor)), divisor)


def truncated_mean(value: Column) -> Column:
    """Aggregate non-null integers to their mean, truncated toward zero. Return null if there are none."""
    return truncated_div(F.sum(value), F.count(value))


def ratio_half_even(dividend: Column, divisor: Column | int, digits: int) -> Column:
    """Divide an integer by a positive integer, rounding half to even at `digits` decimal places."""
    scale, divisor = 10**digits, F.lit(divisor)
    # Only the remainder is scaled, so a large dividend cannot overflow.
    biased_remainder = F.pmod(dividend, divisor) * (2 * scale) + divisor
    half_up = floor_div(dividend, divisor) * scale + truncated_div(
        biased_remainder, divisor * 2
    )
    is_tie = biased_remainder % (divisor * 2) == 0
    return (half_up - F.when(is_tie, F.pmod(half_up, F.lit(2))).otherwise(0)) / scale


def ratio_half_away(dividend: Column, divisor: Column, digits: int) -> Column:
    """Divide two integers, rounding half away from zero at `digits` decimal places."""
    scale = 10**digits
    rounding_bias = F.when(dividend < 0, -F.abs(divisor)).otherwise(F.abs(divisor))
    return truncated_div(dividend * (2 * scale) + rounding_bias, divisor * 2) / scale
