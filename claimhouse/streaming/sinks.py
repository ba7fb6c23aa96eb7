"""Build and run streaming jobs that write to a namespace with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from claimhouse.runtime.session import (
    SHUFFLE_PARTITIONS_SETTING,
    get_shuffle_partitions,
)
from claimhouse.sources.namespace import Namespace

# State grows with the number of claims, so keep it on disk in RocksDB unless the session overrides this.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Session setting: how long a running stream retains replaced files for readers that still use them.
RETENTION_SETTING = "spark.claimhouse.retentionSeconds"
DEFAULT_RETENTION_SECONDS = 6 * 3600

_POLL_SECONDS = 0.05

# A query copies the session's settings at startup, so queries must not start concurrently.
_start_lock = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that writes to ``table``. Every run mode resumes from the checkpoint."""

    target: Namespace
    table: str
    writer: DataStreamWriter

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start the query in the background with a processing-time trigger of ``interval``."""
        return self._start(processingTime=interval)

    def drain(self) -> None:
        """Process all available input, then stop."""
        self._start(availableNow=True).awaitTermination()

    def run_one_batch(self) -> None:
        """Process the next micro-batch, if there is one, then stop."""
        # The first trigger fires immediately, and the query is stopped long before the second.
        query = self._start(processingTime="36500 days")
        try:
            while not query.awaitTermination(_POLL_SECONDS):
                if query.status["message"] == "Waiting for next trigger":
                    return
        finally:
            query.stop()

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        with _start_lock, _use_state_store_settings(self.target.spark):
            return self.writer.trigger(**trigger).start()


def build_append_job(df: DataFrame, target: Namespace, table: str) -> StreamJob:
    """Build a job that appends through Spark's file sink, whose log hides uncommitted batches."""
    writer = _checkpointed_writer(df, target, table).format("parquet")
    return StreamJob(
        target, table, writer.option("path", target.sink_location(table, df.schema))
    )


def build_upsert_job(
    df: DataFrame, target: Namespace, table: str, keys: Sequence[str]
) -> StreamJob:
    """Build a job that upserts a streaming aggregate's updated rows. Batch retries are idempotent."""

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        _vacuum_expired(target)
        target.upsert(table, batch_df, keys)

    writer = (
        _checkpointed_writer(df, target, table)
        .outputMode("update")
        .foreachBatch(upsert_batch)
    )
    return StreamJob(target, table, writer)


def build_merge_job(
    df: DataFrame,
    target: Namespace,
    table: str,
    merge_batch: Callable[[DataFrame], object],
) -> StreamJob:
    """Build a job that calls ``merge_batch`` once per batch, committing atomically with the batch ID."""
    last_batch_key = f"last_batch_of_{table}"

    def merge_once(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= target.note(last_batch_key, -1):
            # The previous run stopped just after committing this batch. Spark's state must still advance.
            batch_df.write.format("noop").mode("append").save()
            return
        _vacuum_expired(target)
        with target.transaction():
            merge_batch(batch_df)
            target.set_note(last_batch_key, batch_id)

    writer = (
        _checkpointed_writer(df, target, table)
        .outputMode("update")
        .foreachBatch(merge_once)
    )
    return StreamJob(target, table, writer)


def _vacuum_expired(target: Namespace) -> None:
    target.release(
        float(target.spark.conf.get(RETENTION_SETTING, str(DEFAULT_RETENTION_SECONDS)))
    )


def _checkpointed_writer(
    df: DataFrame, target: Namespace, table: str
) -> DataStreamWriter:
    # The checkpoint path is stored in the namespace, so resetting the namespace also resets the stream.
    checkpoint_key = f"checkpoint_of_{table}"
    if target.note(checkpoint_key) is None:
        if table in target:
            # The existing rows are not in the stream's state, so it would duplicate or overwrite them.
            raise ValueError(
                f"{table} in {target.location} was not written by this stream"
            )
        target.set_note(checkpoint_key, f"_streams/{table}-{uuid4().hex}")
    location = f"{target.location}/{target.note(checkpoint_key)}"
    return df.writeStream.option("checkpointLocation", location)


@contextmanager
def _use_state_store_settings(spark: SparkSession) -> Iterator[None]:
    defaults = {
        **_STATE_SETTINGS,
        SHUFFLE_PARTITIONS_SETTING: str(get_shuffle_partitions(spark)),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
