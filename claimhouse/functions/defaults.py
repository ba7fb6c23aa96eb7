"""Default values for missing keys and attributes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentinel values for missing strings and missing ids or codes, used throughout the warehouse.
UNKNOWN = "unknown"
UNKNOWN_ID = 0


def typed_defaults(df: DataFrame, defaults: Mapping[str, object]) -> dict[str, Column]:
    """Return each default as a literal of its column's type, so 0 also works for a string column."""
    schema = df.select(*defaults).schema
    return {
        name: F.lit(value).cast(field.dataType)
        for (name, value), field in zip(defaults.items(), schema, strict=True)
    }


def or_unknown(column: Column | str) -> Column:
    """Replace nulls with ``'unknown'``."""
    return F.coalesce(column, F.lit(UNKNOWN))


def or_zero(column: Column | str) -> Column:
    """Replace nulls with 0."""
    return F.coalesce(column, F.lit(0))


def is_known_key(key: str) -> Column:
    """Check that a string key is not null, empty or ``'unknown'``."""
    return F.col(key).isNotNull() & ~F.col(key).isin("", UNKNOWN)
