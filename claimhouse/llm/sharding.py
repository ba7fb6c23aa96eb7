"""Split rows into contiguous shards of roughly equal size using global prefix sums."""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimhouse.llm.arrays import lengths_to_offsets
from claimhouse.llm.corpus import text_or_empty
from claimhouse.llm.tasks import ColumnBatch, map_partitions
from claimhouse.runtime.scratch import materialize
from claimhouse.runtime.session import get_shuffle_partitions


class PrefixSums(NamedTuple):
    """``rows`` holds each input ``row`` with its ``size``, ``rows_before`` and ``size_before``."""

    rows: DataFrame
    total: int


def stored_size_bytes() -> Column:
    """Return a text's size in a shard: its UTF-8 byte length plus one separator byte."""
    return F.octet_length(text_or_empty()).cast("long") + 1


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column | None = None,
    order_by: Sequence[Column | str] = ("doc_id",),
) -> DataFrame:
    """Add each row's ``shard`` and ``slot`` within it, both zero-based and following ``order_by``.

    The cumulative size is divided into ``num_shards`` equal ranges. Each row is assigned to the
    range containing its midpoint, so no shard deviates from the target size by more than the
    largest row. ``size`` must be positive and defaults to ``stored_size_bytes``, which counts null
    text as one byte.

    Nulls sort first. Ties are broken by size, and duplicate rows each get their own slot. A shard
    can be empty if a single row spans its range, and empty input produces no shards. Existing
    ``shard`` and ``slot`` columns are replaced; all others pass through.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    prefix_sums, total_size = compute_prefix_sums(
        df, order_by, stored_size_bytes() if size is None else size
    )
    doubled_midpoint = F.col("size_before").cast("decimal(20,0)") * 2 + F.col("size")
    shard_id = F.call_function(
        "div", doubled_midpoint * num_shards, F.lit(2 * max(total_size, 1))
    )
    sharded = prefix_sums.withColumn("shard", shard_id.cast("int"))
    shard_offsets = dict(sharded.groupBy("shard").agg(F.min("rows_before")).collect())
    slot = F.col("rows_before") - _lookup_by_index(
        [shard_offsets.get(s, 0) for s in range(num_shards)], "shard"
    )
    assigned_row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", slot)
    )
    return sharded.select(assigned_row.alias("row")).select("row.*")


def write_shards(sharded: DataFrame, location: str) -> None:
    """Write ``assign_shards`` output as Parquet partitioned by shard, each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        location
    )


def compute_prefix_sums(
    df: DataFrame, order_by: Sequence[Column | str], size: Column
) -> PrefixSums:
    """Compute exclusive prefix sums of the row count and ``size``, ordered by ``order_by``.

    After a single range shuffle, each partition computes its local prefix sums. Only per-partition
    totals are collected, and each partition's sums are offset by the totals of preceding ones.
    """
    sized = df.select(
        F.struct(*order_by, size).alias("place"),
        F.struct("*").alias("row"),
        size.cast("long").alias("size"),
    )
    partitioned = range_partition_and_sort(sized, "place").withColumn(
        "part", F.spark_partition_id()
    )
    schema = (
        StructType(list(partitioned.schema))
        .add("rows_before", "long")
        .add("size_before", "long")
    )
    # Materialize because range boundaries are sampled and would change on recomputation.
    local_sums = materialize(
        map_partitions(partitioned, _add_local_prefix_sums, schema)
    )

    counts, sizes = np.zeros(
        (2, get_shuffle_partitions(df.sparkSession)), np.int64
    ).tolist()
    for partition_id, count, total in (
        local_sums.groupBy("part").agg(F.count("*"), F.sum("size")).collect()
    ):
        counts[partition_id], sizes[partition_id] = count, total
    global_sums = {
        name: F.col(name)
        + _lookup_by_index(list(accumulate(totals, initial=0)), "part")
        for name, totals in (("rows_before", counts), ("size_before", sizes))
    }
    return PrefixSums(local_sums.withColumns(global_sums).drop("part"), sum(sizes))


def range_partition_and_sort(df: DataFrame, sort_col: str) -> DataFrame:
    """Sort rows by ``sort_col`` within and across partitions, then drop that column.

    The source partition id breaks ties, so even identical rows can be spread across partitions.
    """
    with_tiebreaker = df.withColumn(
        sort_col, F.struct(sort_col, F.spark_partition_id())
    )
    partitioned = with_tiebreaker.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), sort_col
    )
    return partitioned.sortWithinPartitions(sort_col).drop(sort_col)


def _add_local_prefix_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    row_count = total_size = 0
    for batch in batches:
        prefix_sums = total_size + lengths_to_offsets(batch["size"].to_numpy())
        columns = dict(zip(batch.schema.names, batch.columns, strict=True))
        yield columns | {
            "rows_before": row_count + np.arange(len(batch)),
            "size_before": prefix_sums[:-1],
        }
        row_count = row_count + len(batch)
        total_size = prefix_sums[-1]


def _lookup_by_index(values: list[int], index_col: str) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")[F.col(index_col)]
