"""Store intermediate results in the shared checkpoint directory so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from claimhouse.runtime.files import HadoopPath
from claimhouse.runtime.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[str, str] = {}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is cleaned up when the Spark application exits."""
    return f"{_get_application_folder(spark, get_checkpoint_folder(spark))}/{prefix}-{uuid4().hex}"


def parquet_writer(rows: DataFrame, *, dictionaries: bool = True) -> DataFrameWriter:
    """Return a Parquet writer. Dictionary encoding is slow and saves little on IDs and amounts."""
    writer = rows.write.format("parquet")
    return (
        writer if dictionaries else writer.option("parquet.enable.dictionary", "false")
    )


def materialize(rows: DataFrame, *, dictionaries: bool = True) -> DataFrame:
    """Write the DataFrame to shared scratch storage and return a scan of the result.

    This truncates the lineage. Unlike a checkpoint, Parquet also gives the optimizer accurate
    size statistics and supports column pruning in downstream reads.
    """
    spark = rows.sparkSession
    location = scratch_location(spark, "rows")
    parquet_writer(rows, dictionaries=dictionaries).parquet(location)
    return spark.read.schema(rows.schema).parquet(location)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up the shuffle files of each query in the block as soon as it finishes.

    Otherwise they remain until garbage collection, even though materialized results do not need them.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _get_application_folder(spark: SparkSession, parent: str) -> str:
    if parent not in _application_folders:
        folder = HadoopPath(spark, parent).new_folder("claimhouse")
        folder.remove_at_exit()
        _application_folders[parent] = str(folder)
    return _application_folders[parent]
