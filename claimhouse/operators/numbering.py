"""Global, gap-free row numbering without a single-partition sort."""

from __future__ import annotations

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimhouse.operators.weights import expand, split_into_chunks
from claimhouse.runtime.scratch import materialize
from claimhouse.runtime.session import get_shuffle_partitions

SLICE_ID = "_slice"
POSITION = "_position"


class NumberedRows(NamedTuple):
    rows: DataFrame
    row_count: int


def range_partition_rows(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition rows by ``order_by`` into sorted slices of roughly equal size.

    Adds ``SLICE_ID`` and a ``POSITION`` that increments by one within each slice. The source
    partition id breaks ties, so even identical rows are distributed. Weighted rows are shuffled and
    sorted in chunks before being expanded. The result is materialized because range boundaries are
    sampled and would change on recomputation.
    """
    # Set the count explicitly: AQE coalesces partitions by size, and similar rows compress well.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return materialize(
        split_into_chunks(df, "_run")
        .withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(num_partitions, *order_by, "_origin", "_run")
        .drop("_origin", "_run")
        .sortWithinPartitions(*order_by)
        .transform(expand)
        .withColumns(
            {
                SLICE_ID: F.spark_partition_id(),
                POSITION: F.monotonically_increasing_id(),
            }
        ),
        dictionaries=False,
    )


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_column: str, first: int = 1
) -> NumberedRows:
    """Add bigint row numbers as ``output_column``, ordered by ``order_by``, starting at ``first``.

    Requires one range shuffle and collects only one summary row per slice to the driver.
    """
    sliced = range_partition_rows(df, order_by)
    slice_stats = sorted(
        sliced.groupBy(SLICE_ID).agg(F.min(POSITION), F.count("*")).collect()
    )
    offsets = [0] * (slice_stats[-1][SLICE_ID] + 1 if slice_stats else 0)
    row_count = 0
    for slice_id, first_position, slice_size in slice_stats:
        offsets[slice_id] = first + row_count - first_position
        row_count += slice_size
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[F.col(SLICE_ID)]
    numbered = sliced.select((F.col(POSITION) + offset).alias(output_column), "*")
    return NumberedRows(numbered.drop(SLICE_ID, POSITION), row_count)
