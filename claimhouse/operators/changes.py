"""Conditional updates and slowly changing dimension (SCD) Type 0 and Type 1 operations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimhouse.operators.latest import get_latest_rows
from claimhouse.operators.skew import NO_HOT_KEYS, HotKeys, skew_join


def update_where(
    df: DataFrame, condition: Column, updates: Mapping[str, Column]
) -> DataFrame:
    """Update columns on rows matching ``condition``. Chained updates run in a single pass."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def find_new_rows(
    existing: DataFrame, incoming: DataFrame, key: str, hot_keys: HotKeys = NO_HOT_KEYS
) -> DataFrame:
    """Return incoming rows with new keys, using a null-safe anti join (SCD Type 0)."""
    existing_keys = existing.select(key).distinct()
    return skew_join(
        incoming, [existing_keys], key, hot_keys, "left_anti", match_nulls=True
    )


def upsert_latest(
    existing: DataFrame,
    incoming: DataFrame,
    key: str,
    time_columns: Sequence[str],
    nulls_latest: bool = True,
) -> DataFrame:
    """Upsert incoming rows, keeping the latest row per key (SCD Type 1).

    Both inputs include the ``time_columns`` used for ordering, so arrival order does not matter.
    Ties are broken by the greatest values in the remaining columns, compared left to right.
    """
    value_columns = [
        column for column in existing.columns if column not in (key, *time_columns)
    ]
    merged = existing.unionByName(incoming)
    return get_latest_rows(
        merged, [key], time_columns, value_columns, nulls_latest=nulls_latest
    )
