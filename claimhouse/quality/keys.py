"""Uniqueness checks for dimension keys."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimhouse.model.dimensions import id_column
from claimhouse.operators.combine import union_all

log = logging.getLogger(__name__)


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the duplicate values of ``key``, including null, with their ``row_count``."""
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )


def find_duplicate_dimension_keys(dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Return each dimension's duplicate keys as ``dimension``, ``key_value`` and ``row_count``."""
    return union_all(
        find_duplicate_keys(df, id_column(name)).select(
            F.lit(name).alias("dimension"),
            F.col(id_column(name)).cast("string").alias("key_value"),
            "row_count",
        )
        for name, df in dimensions.items()
    )


def warn_of_duplicate_keys(name: str, dimension: DataFrame) -> None:
    """Log a warning if the dimension has duplicate keys."""
    duplicate_count = find_duplicate_keys(dimension, id_column(name)).count()
    if duplicate_count:
        log.warning("%s has %d ids that occur more than once", name, duplicate_count)
