"""Deduplicate to the latest row per key using aggregation.

Unlike a ranking window, this supports partial aggregation before the shuffle, can compute sums and
counts in the same pass, and works on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def version_struct(
    time_columns: Sequence[str], value_columns: Sequence[str], nulls_latest: bool = True
) -> Column:
    """Build a struct sort key that compares greater for more recent rows.

    Rows are ordered by ``time_columns``, with nulls as the latest unless ``nulls_latest`` is false.
    Ties are broken by the greatest ``value_columns`` in the given order, where nulls sort first and
    strings compare by code point.
    """
    fields: list[Column | str] = []
    for column in time_columns:
        if nulls_latest:
            fields.append(F.col(column).isNull().alias(f"_{column}_missing"))
        fields.append(column)
    return F.struct(*fields, *value_columns)


def get_latest_rows(
    df: DataFrame,
    keys: Sequence[str],
    time_columns: Sequence[str],
    value_columns: Sequence[str],
    *,
    nulls_latest: bool = True,
    **aggregates: Column,
) -> DataFrame:
    """Return the time and value columns of the latest row per key, plus any ``aggregates``.

    The result retains ``time_columns``, so it can be merged with newer rows by calling this again.
    """
    latest = F.max(version_struct(time_columns, value_columns, nulls_latest)).alias(
        "_latest"
    )
    grouped = df.groupBy(*keys).agg(
        latest, *(c.alias(name) for name, c in aggregates.items())
    )
    return grouped.select(
        *keys,
        *(f"_latest.{name}" for name in (*time_columns, *value_columns)),
        *aggregates,
    )


def get_min_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """Return the minimum row per key, comparing the other columns left to right, nulls last."""
    value_columns = [column for column in df.columns if column != key]
    min_rows = df.groupBy(key).agg(
        F.min(version_struct(value_columns, ())).alias("_row")
    )
    return min_rows.select(key, *(f"_row.{name}" for name in value_columns))
