"""Exact sums and half-up rounding of money and usage amounts.

Summing doubles gives results that depend on the order rows arrive in, and
a total such as 100.005 may round either way.  Amounts are therefore summed
as decimals (exact and order-independent, so partial aggregates merge in
any order) and rounded half-up before turning back into doubles.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Digits kept after the point when a double amount becomes a decimal.
SCALE = 8
EXACT = f"decimal(38,{SCALE})"


def exact_sum(col: str | Column) -> Column:
    """Order-independent sum of a double column, as ``decimal(38, 8)``; infinity and NaN are errors."""
    c = F.col(col) if isinstance(col, str) else col
    countable = c.isNull() | (F.abs(c) < F.lit(float("inf")))
    return F.sum(F.when(countable, c.cast(EXACT)).otherwise(F.raise_error(F.lit("an amount to be summed is not finite"))))


def round_half_up(value: Column, digits: int = 2) -> Column:
    """Round a decimal half away from zero and return a double."""
    return F.round(value, digits).cast("double")


def rounded_total(col: str | Column, digits: int = 2) -> Column:
    """``round(sum(col), digits)`` computed exactly."""
    return round_half_up(exact_sum(col), digits)
