"""Compact range predicates that cover a set of keys, for data skipping in sorted files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from claimhouse.functions.naming import quoted

_MAX_RANGES = 512
_BITS_PER_LEVEL = 4


def build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a range predicate covering every non-null value of the integer column ``key``.

    Values are bucketed by increasingly long bit prefixes, and the finest level with at most
    ``_MAX_RANGES`` buckets defines the ranges. Parquet checks these against page min/max
    statistics, so fewer or more clustered keys mean less data is read. For non-integer types, the
    predicate matches all rows.
    """
    if not isinstance(df.schema[key].dataType, IntegralType):
        return F.lit(True)
    value = F.col(key).cast("long").alias("value")
    shift = F.explode(F.sequence(F.lit(0), F.lit(63), F.lit(_BITS_PER_LEVEL))).alias(
        "shift"
    )
    buckets = (
        df.filter(value.isNotNull())
        .select(value, shift)
        .groupBy("shift", F.expr("shiftright(value, shift)"))
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .orderBy(F.desc("shift"))
        .take(_MAX_RANGES + 1)
    )
    min_shift = buckets[-1].shift + _BITS_PER_LEVEL if len(buckets) > _MAX_RANGES else 0
    quoted_key = quoted(key)
    ranges = [
        f"{quoted_key} >= {b.low}L AND {quoted_key} <= {b.high}L"
        for b in buckets
        if b.shift == min_shift
    ]
    return F.expr(" OR ".join(ranges) or "false")
