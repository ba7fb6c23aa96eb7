"""Exact-size random sampling that is independent of the input partitioning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimhouse.operators.weights import ROW_WEIGHT, copies, split_into_chunks

# Rows with a larger weight are split into chunks so that multiple tasks can sample them.
_COPIES_PER_CHUNK = 100_000


def random_sample(df: DataFrame, sample_size: int, seed: int = 0) -> DataFrame:
    """Sample exactly ``sample_size`` rows without replacement, or all rows if there are fewer.

    Each row is hashed on its values and its index among its duplicates, and the rows with the
    lowest hashes are selected. Each task keeps only its local top N, so no full sort or
    materialization is needed. The copies of a weighted row count as separate rows.
    """
    if sample_size < 0:
        raise ValueError("The sample size cannot be negative")
    columns = df.drop(ROW_WEIGHT).columns
    weighted_df = df.groupBy(*columns).agg(F.sum(copies(df)).alias(ROW_WEIGHT))
    chunks = split_into_chunks(weighted_df, "_run", _COPIES_PER_CHUNK)
    is_first = F.col("_run") == 0
    balanced_df = chunks.filter(is_first).union(
        chunks.filter(~is_first).repartition(*columns, "_run")
    )
    exploded_df = balanced_df.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), ROW_WEIGHT))
    )
    row_hash = F.xxhash64(
        F.lit(seed), *columns, *map(F.isnull, columns), "_run", "_copy"
    )
    return (
        exploded_df.withColumn("_lot", row_hash)
        .orderBy("_lot", *columns)
        .limit(sample_size)
        .select(*columns)
    )
