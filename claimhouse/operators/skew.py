"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimhouse.functions.naming import quoted
from claimhouse.operators.weights import ROW_WEIGHT, expand, split_into_chunks
from claimhouse.runtime.scans import (
    get_broadcast_threshold,
    estimate_size_bytes,
    get_row_count_upper_bound,
)
from claimhouse.runtime.session import get_shuffle_partitions

# Session setting: a key with fewer rows than this is never treated as hot.
HOT_KEY_ROWS_SETTING = "spark.claimhouse.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 100_000

# The sampling fraction is chosen to yield about this many rows for the smallest hot key.
_SAMPLED_ROWS_PER_HOT_KEY = 100

# Limits on the hot keys collected, the rows added by salting, and the size of a broadcast table.
_MAX_HOT_KEYS = 10_000
_MAX_REPLICATED_ROWS = 1_000_000
_MAX_BROADCAST_BYTES = 10 * 2**20

# A task's hash table cannot spill, and is several times larger than its source files.
_MAX_HASH_JOIN_BYTES = 4 * 2**20

_SALT = "_salt"

# xxhash64 returns its seed for a null input.
_NULL_HASH = 42


@dataclass(frozen=True)
class HotKeys:
    """Hashes of skewed keys. They only affect partitioning, never a job's results."""

    hashes: tuple[int, ...] = ()

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def include(self, keys: Sequence[str]) -> Column:
        """Return a predicate that is true where the columns ``keys`` hold a hot key."""
        return F.expr(
            f"{_key_hash(keys)} IN ({', '.join(f'{h}L' for h in self.hashes)})"
        )


NO_HOT_KEYS = HotKeys()


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the minimum row count for a key to be considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(rows: DataFrame, *keys: str) -> HotKeys:
    """Estimate the hot values of the key formed by the columns ``keys`` from a sample.

    A value, including null, is hot if its row count reaches ``get_hot_key_threshold`` and would
    fill half of an average shuffle partition. Only a bounded number of the most frequent keys are
    returned; the rest get no skew handling, which gives the same results. Sampling is skipped only
    if the table is known to have fewer rows than the threshold.
    """
    threshold = get_hot_key_threshold(rows.sparkSession)
    max_rows = get_row_count_upper_bound(rows)
    if max_rows is not None and max_rows < threshold:
        return NO_HOT_KEYS
    sampled_threshold = min(threshold, _SAMPLED_ROWS_PER_HOT_KEY)
    counts = dict(
        rows.sample(fraction=sampled_threshold / threshold, seed=0)
        .select(F.expr(_key_hash(keys)).alias("key"))
        .rollup("key")
        .count()
        .filter(F.col("count") >= sampled_threshold)
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    half_partition = counts.pop(None, 0) / (
        2 * get_shuffle_partitions(rows.sparkSession)
    )
    return HotKeys(
        tuple(key for key, count in counts.items() if count >= half_partition)
    )


def repartition_hot_duplicates(rows: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Redistribute oversized groups of duplicate rows across all partitions, keeping every row.

    Duplicates compress so well that one input partition can hold them all, and salting and slicing
    can only distinguish them by partition. They are pre-aggregated into counts, shuffled and then
    expanded again. Such a group also makes its key hot, so detection is skipped if ``hot_keys`` is
    empty.
    """
    hot_duplicates = hot_keys and find_hot_keys(rows, *rows.columns)
    if not hot_duplicates:
        return rows
    is_hot_duplicate = hot_duplicates.include(rows.columns)
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    weighted_df = (
        rows.filter(is_hot_duplicate)
        .groupBy(*rows.columns)
        .agg(F.count("*").alias(ROW_WEIGHT))
    )
    chunks = split_into_chunks(
        weighted_df, "_share", F.ceil(F.col(ROW_WEIGHT) / num_partitions)
    )
    repartitioned_df = expand(
        chunks.repartitionById(num_partitions, "_share").drop("_share")
    )
    return rows.filter(~is_hot_duplicate).unionByName(repartitioned_df)


def skew_join(
    rows: DataFrame,
    lookups: Sequence[DataFrame],
    key: str,
    hot_keys: HotKeys,
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows`` to lookup tables that are unique on ``key``, salting hot keys to reduce skew.

    Rows with a hot key are salted by their input partition id, and the matching row in each lookup
    table is replicated for every salt value. This salt also separates duplicate rows and, unlike a
    random salt, is stable across task retries.
    """
    if hot_keys.hashes == (_NULL_HASH,) and not match_nulls:
        return _join_with_salted_nulls(rows, lookups, key, how)
    if hot_keys:
        max_salts = _MAX_REPLICATED_ROWS // len(hot_keys.hashes)
        salts_per_hot_key = min(
            get_shuffle_partitions(rows.sparkSession) * 4, max_salts
        )
        num_salts = F.when(hot_keys.include([key]), salts_per_hot_key).otherwise(1)
        rows = rows.withColumn(_SALT, F.pmod(F.spark_partition_id(), num_salts))
        lookups = [
            df.withColumn(_SALT, F.explode(F.sequence(F.lit(0), num_salts - 1)))
            for df in lookups
        ]
    for lookup_df in lookups:
        lookup_df = lookup_df.withColumnsRenamed(
            {key: "_table_key", _SALT: "_table_salt"}
        )
        left_key = F.col(key)
        right_key = F.col("_table_key")
        join_condition = (
            left_key.eqNullSafe(right_key) if match_nulls else left_key == right_key
        )
        if hot_keys:
            join_condition &= F.col(_SALT) == F.col("_table_salt")
        rows = rows.join(lookup_df, join_condition, how).drop(
            "_table_key", "_table_salt"
        )
    return rows.drop(_SALT)


def join_small_table(
    rows: DataFrame, lookup_df: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Broadcast join a lookup table, falling back to ``skew_join`` if it is too large."""
    if estimate_size_bytes(lookup_df) <= _MAX_BROADCAST_BYTES:
        return rows.join(F.broadcast(lookup_df), key, how)
    return skew_join(
        rows, [hint_hash_join_if_small(lookup_df)], key, find_hot_keys(rows, key), how
    )


def hint_hash_join_if_small(
    lookup_df: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Hint a shuffle hash join to avoid a sort if the table's size per partition is small.

    Expects one row per key. A table that Spark would broadcast is returned unchanged, since the
    hint would prevent the broadcast.
    """
    spark = lookup_df.sparkSession
    max_bytes = _MAX_HASH_JOIN_BYTES * (num_partitions or get_shuffle_partitions(spark))
    use_hash_join = (
        get_broadcast_threshold(spark) < estimate_size_bytes(lookup_df) <= max_bytes
    )
    return lookup_df.hint("shuffle_hash") if use_hash_join else lookup_df


def with_group_aggregates(
    rows: DataFrame, key: str, hot_keys: HotKeys, **aggregates: Column
) -> DataFrame:
    """Add per-key aggregates as columns on every row.

    Uses a window if there are no hot keys. Otherwise it aggregates and joins the result back,
    which reads ``rows`` twice.
    """
    if not hot_keys:
        window = Window.partitionBy(key)
        return rows.withColumns(
            {name: expr.over(window) for name, expr in aggregates.items()}
        )
    aggregated_df = rows.groupBy(key).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return skew_join(rows, [aggregated_df], key, hot_keys, match_nulls=True)


def _join_with_salted_nulls(
    rows: DataFrame, lookups: Sequence[DataFrame], key: str, how: str
) -> DataFrame:
    """Join to lookup tables, salting only the null keys.

    Nulls never match, so they can be shuffled under any placeholder key and the lookup tables need
    no extra shuffle.
    """
    null_salt = (
        F.spark_partition_id()
        .cast("string")
        .try_cast(rows.select(key).schema[0].dataType)
    )
    rows = rows.withColumn("_route", F.coalesce(key, null_salt))
    join_condition = (F.col("_route") == F.col("_table_key")) & F.col(key).isNotNull()
    for lookup_df in lookups:
        lookup_df = lookup_df.withColumnRenamed(key, "_table_key")
        rows = rows.join(lookup_df, join_condition, how).drop("_table_key")
    return rows.drop("_route")


def _key_hash(columns: Sequence[str]) -> str:
    # Cast to string so that int and bigint keys on opposite sides of a join get the same hash.
    cast_exprs = ", ".join(f"cast({quoted(column)} AS string)" for column in columns)
    return f"xxhash64({cast_exprs})"
