"""Numeric parsing for untrusted strings, and arithmetic that returns null instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.schemas import MONEY

# An optional sign, digits with an optional decimal point, and an optional exponent. Spark's own
# cast would also accept padding, "NaN", "inf" and suffixes such as "1d".
NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
INTEGER_PATTERN = r"\A-?\d+\z"
EXACT_DECIMAL_TYPE = "DECIMAL(38,18)"


def is_finite(value: Column | str) -> Column:
    """Check that a value is neither NaN nor infinite, returning null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def parse_double(text: Column) -> Column:
    """Parse a string as a double, returning null unless it is a finite number."""
    return F.when(text.rlike(NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_decimal(text: Column, decimal_type: str = EXACT_DECIMAL_TYPE) -> Column:
    """Parse a string as a decimal, rounding half away from zero and returning null on overflow."""
    # Keep extreme exponents out of the cast, which would expand all their digits.
    magnitude = F.abs(text.try_cast("double"))
    bounded_text = F.when(magnitude < 1e-38, "0").when(magnitude < 1e38, text)
    return F.when(text.rlike(NUMBER_PATTERN), bounded_text.try_cast(decimal_type))


def parse_money(text: Column) -> Column:
    """Parse a price rounded to cents (2.675 becomes 2.68), returning null if it exceeds ten digits."""
    return parse_decimal(text, MONEY)


def parse_integer(text: Column) -> Column:
    """Parse digits with an optional minus sign as a 64-bit integer, returning null for anything else."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_truncated(text: Column) -> Column:
    """Parse a number as a 64-bit integer, truncating toward zero and returning null on overflow."""
    integer_part = F.substring_index(text, ".", 1).try_cast("bigint")
    return F.when(text.rlike(r"\A[+-]?\d++\.?\d*+\z"), integer_part).otherwise(
        parse_decimal(text).try_cast("bigint")
    )


def percent_change(current: Column, previous: Column) -> Column:
    """Return the percentage change from ``previous``, or null if ``previous`` is null or zero."""
    return F.try_divide(current - previous, previous) * 100


def divide_to_cents(total: Column, count: Column) -> Column:
    """Divide a decimal total by a count, returning a double rounded half to even at two decimal places.

    Decimal division rounds before ``bround`` can be applied, so ties are resolved from the exact
    remainder. Quotients too large for cent precision in a double are left unrounded.
    """
    divisor = count.cast("decimal(12,0)") * F.expr("0.01BD")
    half_divisor = count.cast("decimal(12,0)") * F.expr("0.005BD")
    cents = F.call_function("div", F.abs(total), divisor)
    remainder = F.abs(total) % divisor
    round_up = (remainder > half_divisor) | (
        (remainder == half_divisor) & (cents % 2 == 1)
    )
    rounded = F.signum(total).cast("int") * (cents + round_up.cast("int")) / 100
    quotient = total.cast("double") / count
    return F.when(F.abs(quotient) < 1e15, rounded).otherwise(quotient)
