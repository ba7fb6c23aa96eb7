"""Billed unit totals. A single line can approach 2^63, so sums use decimals to avoid overflow."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def widen_for_sum(column: str) -> Column:
    """Cast units to decimal so that sums do not overflow, regardless of summation order."""
    return F.col(column).cast("decimal(19,0)")


def try_cast_units(total: Column) -> Column:
    """Cast a sum of ``widen_for_sum`` values to bigint, returning null on overflow."""
    return total.try_cast("bigint")
