"""Monetary arithmetic. Amounts stay decimal, so totals are exact regardless of summation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(18,2)"
SUBTOTAL_TYPE = "decimal(28,2)"
GRAND_TOTAL_TYPE = "decimal(38,2)"


def total(amount: Column | str, result_type: str = GRAND_TOTAL_TYPE) -> Column:
    """Sum the amounts, returning 0 for an empty or all-null group."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(result_type)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def log2_bucket(amount: str) -> Column:
    """Return the integer b such that ``2^b <= amount < 2^(b+1)``, for a positive amount.

    The logarithm only finds the nearest bucket boundary. The comparison with that boundary uses
    decimals to avoid floating-point error.
    """
    exponent = F.round(F.log2(amount)).cast("int")
    is_below_boundary = F.col(amount) < F.pow(2.0, exponent).cast("decimal(38,8)")
    return exponent - is_below_boundary.cast("int")
