"""Exact percentiles per group, without holding a group's values in memory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimhouse.operators.ordered import OrderedGroups, group_sum, running_sum
from claimhouse.operators.skew import HotKeys
from claimhouse.operators.weights import copies


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    hot_keys: HotKeys,
) -> DataFrame:
    """Return one row per key with ``value_count``, ``mean`` and each named percentile.

    Uses the nearest-rank method: a percentile is the smallest value with at least that percentage
    of the group's values at or below it. Rows may be weighted, null values are ignored, and equal
    values are pre-aggregated into counts before the shuffle.
    """
    non_null_df = df.filter(F.col(value_col).isNotNull())
    histogram = non_null_df.groupBy(*keys, value_col).agg(
        F.sum(copies(df)).alias("count")
    )
    cumulative_df = (
        OrderedGroups.of(histogram, keys, [value_col], hot_keys)
        .add(at_or_below=running_sum("count"), size=group_sum("count"))
        .rows()
    )
    scaled_rank = F.col("at_or_below") * 100
    return cumulative_df.groupBy(*keys).agg(
        F.sum("count").alias("value_count"),
        (
            F.sum(F.col(value_col) * F.col("count")).cast("double") / F.sum("count")
        ).alias("mean"),
        *(
            F.min(
                F.when(scaled_rank >= F.col("size") * percent, F.col(value_col))
            ).alias(name)
            for name, percent in percentiles.items()
        ),
    )
