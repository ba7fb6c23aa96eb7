"""Weighted rows: a compact representation of duplicate rows.

A table with a ``ROW_WEIGHT`` column stores each row once, with its occurrence count. Weighted
totals match those of the expanded table, so the duplicates never need to be materialized. In a
table without the column, every row has a weight of 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_WEIGHT = "copies"


def copies(rows: DataFrame) -> Column:
    """Return the row weight column, or a literal 1 if the table is unweighted."""
    return F.col(ROW_WEIGHT) if ROW_WEIGHT in rows.columns else F.lit(1)


def weighted_value(rows: DataFrame, column: str) -> Column:
    """Return the column multiplied by the row weight."""
    return (
        F.col(column) * F.col(ROW_WEIGHT)
        if ROW_WEIGHT in rows.columns
        else F.col(column)
    )


def split_into_chunks(
    rows: DataFrame, chunk_col: str, chunk_size: Column | int = 32
) -> DataFrame:
    """Split each row into chunks of weight at most ``chunk_size``, indexed in ``chunk_col``.

    Spark sizes partitions by the rows it shuffles. Chunking makes those rows reflect the output
    size of ``expand``, so a few high-weight rows cannot skew most of the work into one task.
    """
    if ROW_WEIGHT not in rows.columns:
        return rows.withColumn(chunk_col, F.lit(0))
    remaining = F.posexplode(
        F.sequence(ROW_WEIGHT, F.lit(1), -F.lit(chunk_size))
    ).alias(chunk_col, "_remaining")
    chunks = rows.select("*", remaining)
    return chunks.withColumn(ROW_WEIGHT, F.least("_remaining", F.lit(chunk_size))).drop(
        "_remaining"
    )


def expand(rows: DataFrame) -> DataFrame:
    """Explode each weighted row into one row per occurrence and drop the weight column."""
    if ROW_WEIGHT not in rows.columns:
        return rows
    repeats = F.array_repeat(F.lit(True), F.col(ROW_WEIGHT).cast("int"))
    return rows.withColumn(ROW_WEIGHT, F.explode(repeats)).drop(ROW_WEIGHT)
