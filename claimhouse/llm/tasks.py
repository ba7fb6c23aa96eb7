"""Helpers for running vectorized code on executors over Arrow batches of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import cache
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimhouse.runtime.files import HadoopPath
from claimhouse.runtime.scratch import scratch_location
from claimhouse.runtime.session import get_shuffle_partitions

ColumnBatch = Mapping[str, Any]

# Spark's default of 10,000 rows per batch uses too much memory when rows are whole documents.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 4 * 2**20


def map_partitions(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterable[ColumnBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Transform each partition's Arrow batches into column batches matching ``schema``."""
    schema, arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in transform(batches):
            yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame, transform: Callable[[pa.RecordBatch], ColumnBatch], schema: str
) -> DataFrame:
    """Apply a stateless transform to each Arrow batch using ``map_partitions``."""
    return map_partitions(df, lambda batches: map(transform, batches), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    transform: Callable[[pa.Table], ColumnBatch],
    schema: str,
) -> DataFrame:
    """Group by ``keys`` and transform each group. The caller must keep group sizes bounded."""
    schema, arrow_schema = _prepare_arrow_task(df.sparkSession, schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(transform(group), schema=arrow_schema)

    # Repartition explicitly: Spark sizes tasks by bytes, a poor estimate of the work per group.
    partitioned = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return partitioned.groupBy(*keys).applyInArrow(process_group, schema)


def _prepare_arrow_task(
    spark: SparkSession, schema: str | StructType
) -> tuple[StructType, pa.Schema]:
    _ship_library(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, DEFAULT_BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark_schema, to_arrow_schema(spark_schema)


@cache
def _ship_library(spark: SparkSession) -> None:
    """Distribute the library to the executors so it does not have to be installed on them."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return  # Imported from an archive that Spark has already distributed.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    archive_path = HadoopPath(spark, scratch_location(spark, "library") + ".zip")
    archive_path.create(buffer.getvalue())
    spark.sparkContext.addPyFile(archive_path.uri())
