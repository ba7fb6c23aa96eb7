"""Helpers for DataFrame unions and joins."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine single-row summaries into one row. Spark computes the inputs in parallel."""
    unioned = union_all(summaries)
    return unioned.agg(*(F.max(column).alias(column) for column in unioned.columns))


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> Column:
    """Build a join condition that treats null keys as equal."""
    return reduce(operator.and_, (left[key].eqNullSafe(right[key]) for key in keys))
