"""Strict number parsing, exact rounding and safe division."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with an optional exponent. A cast alone would also accept "nan", "1d" or " 1".
DECIMAL_NUMBER = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def is_finite(value: Column) -> Column:
    """Check whether the value is neither NaN nor infinite; false for null."""
    return F.coalesce(F.abs(value) < math.inf, F.lit(False))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null."""
    return F.nanvl(value, F.lit(None))


def parse_decimal(text: Column) -> Column:
    """Parse the text as a double; null unless it is exactly one finite decimal number."""
    number = text.try_cast("double")
    return F.when(text.rlike(rf"\A{DECIMAL_NUMBER}\z") & is_finite(number), number)


def parse_digits(text: Column) -> Column:
    """Parse a string of ASCII digits as a long; null on overflow or any other input."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or 0 if the denominator is 0 or either operand is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide by a positive divisor without losing precision on large values."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def rounded_ratio(total: Column, count: Column, places: int = 2) -> Column:
    """Compute ``total / count`` for integers, rounding half away from zero; null if ``count`` is 0.

    Integer arithmetic avoids the floating-point error that would round a quotient such as 1.005 down.
    """
    scale = 10**places
    numerator = F.abs(total).cast("decimal(20, 0)") * (2 * scale) + count
    scaled_ratio = floor_div(numerator, 2 * count)
    return F.when(
        count > 0, F.when(total < 0, -scaled_ratio).otherwise(scaled_ratio) / scale
    )


def rounded_percent(count: Column, total: Column) -> Column:
    """Compute ``100 * count / total`` as an integer, rounding half to even."""
    quotient = floor_div(100 * count, total)
    twice_remainder = 2 * (100 * count - quotient * total)
    should_round_up = (twice_remainder > total) | (
        (twice_remainder == total) & (quotient % 2 == 1)
    )
    return (quotient + should_round_up.cast("int")).cast("int")
