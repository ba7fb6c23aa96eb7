"""Streaming readers for the source tables."""

from __future__ import annotations

import math
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from claimhouse.sources.delivery import Delivery, table_location
from claimhouse.sources.namespace import Namespace
from claimhouse.sources.schemas import declared_schema

REPLAY_BATCHES = 3

_MAX_ROWS_PER_COPIED_FILE = 200_000


def read_landing_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in ``path``, using the source table's declared schema."""
    reader = spark.readStream.schema(declared_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default Spark skips files that are a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(str(path))


def replay_table_as_stream(
    source_dir: str, table: str, target: Namespace, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored source table as several micro-batches to backfill a job in ``target``.

    The table is read in place. If it has fewer than ``num_batches`` files, it is first copied into
    smaller ones, since a file cannot span micro-batches. The path is recorded in ``target``, so
    rerunning the backfill finds no new input.
    """
    spark = target.spark
    replay_key = f"replay_of_{table_location(source_dir, table)}"
    if target.note(replay_key) is None:
        df = Delivery.from_folder(spark, source_dir).table(table)
        path = table_location(source_dir, table)
        if len(df.inputFiles()) < num_batches:
            path = f"{target.location}/_streams/{table}-{uuid4().hex}"
            rows_per_file = min(
                math.ceil(df.count() / num_batches), _MAX_ROWS_PER_COPIED_FILE
            )
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
            df = spark.read.schema(df.schema).parquet(path)
        target.set_note(
            replay_key, [path, math.ceil(len(df.inputFiles()) / num_batches)]
        )
    path, files_per_batch = target.note(replay_key)
    return read_landing_stream(spark, path, table, files_per_batch)
