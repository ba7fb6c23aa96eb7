"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

Fingerprints are deduplicated before the search. When split into ``radius + 2`` blocks, two
fingerprints within the Hamming radius match on at least two blocks. All fingerprints are therefore
hashed into *buckets* once per block pair, and every matching pair shares at least one bucket.
A typical bucket is one shard with one tree. A skewed bucket, such as one caused by a large group of
near-duplicates, is split into shards by an XOR checksum, in which flipping one fingerprint bit
flips one checksum bit. Its trees are then replicated only to shards whose id is within the radius
of their own. Trees are distributed between executors through a join, so no single machine has to
hold all fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimhouse.llm.arrays import concat_ranges, run_offsets
from claimhouse.llm.bktree import BKTree
from claimhouse.llm.corpus import (
    KEY_TYPE,
    document_key,
    join_document_results,
    with_document_key,
    text_or_empty,
)
from claimhouse.llm.expressions import indices
from claimhouse.llm.tasks import ColumnBatch, map_batches, map_partitions
from claimhouse.llm.words import WordBuffer
from claimhouse.llm.xxh64 import hash_spans
from claimhouse.operators.components import with_component_aggregates
from claimhouse.operators.skew import find_hot_keys, skew_join, join_small_table
from claimhouse.runtime.scratch import materialize
from claimhouse.runtime.session import get_shuffle_partitions

_FINGERPRINT_BITS = 64
_BYTE_TO_BITS = np.array(
    [[byte >> bit & 1 for bit in range(8)] for byte in range(256)], float
)

# Matches the seed of Spark's xxhash64, so the hashes can be reproduced in SQL.
_SEED = 42
_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()


@dataclass(frozen=True)
class SimHashConfig:
    """Settings for SimHash near-duplicate detection.

    ``shingle_words`` is the number of words per shingle and ``radius`` is the maximum Hamming
    distance for a match. ``tree_size`` only affects how the work is partitioned.
    """

    shingle_words: int = 3
    radius: int = 2
    tree_size: int = 1024

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.tree_size < 2
            or not 0 <= self.radius <= _FINGERPRINT_BITS - 2
        ):
            raise ValueError(f"{self} is out of range")


def find_near_duplicate_groups(
    documents: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``.

    ``component_id`` is the smallest id in the row's connected component, and is null only if all
    ids in the component are null. A text shorter than a shingle counts as one shingle. Null text
    or text with no words has fingerprint 0, which is matched like any other. Duplicate rows and
    rows that share an id each get their own result. Other columns are ignored, and empty input
    returns no rows.
    """
    hashed = materialize(fingerprints(documents, settings.shingle_words))
    groups = _group_fingerprints(hashed, settings).select("fingerprint", "component_id")
    labelled = skew_join(
        hashed, [groups], "fingerprint", find_hot_keys(hashed, "fingerprint")
    )
    return labelled.select("key.doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashConfig = SimHashConfig()
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``, preserving the schema.

    The row with the smallest id is kept, with nulls sorting first. Ties are broken by text hash.
    """
    hashed = materialize(fingerprints(documents, settings.shingle_words))
    canonical_keys = (
        _group_fingerprints(hashed, settings)
        .filter(F.col("key") == F.col("leader"))
        .select("key")
    )
    deduplicated = join_document_results(
        with_document_key(documents).dropDuplicates(["key"]),
        canonical_keys,
        "left_semi",
    )
    return deduplicated.select("document.*")


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Return each row's ``key`` and SimHash ``fingerprint``.

    A fingerprint bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are
    split on ASCII whitespace and only A-Z is lowercased. Every occurrence of a shingle is counted.
    """
    texts = documents.select(document_key(), text_or_empty())
    schema = f"key {KEY_TYPE}, fingerprint long"
    return map_batches(texts, partial(_fingerprint_batch, shingle_words), schema)


def _fingerprint_batch(shingle_words: int, batch: pa.RecordBatch) -> ColumnBatch:
    words = WordBuffer.of(batch["text"], _NORMALIZATION_TABLE)
    word_counts = np.diff(words.first_words)
    widths = np.clip(word_counts, 1, shingle_words)
    shingle_counts = word_counts - widths + 1
    shingles = words.spans(
        concat_ranges(words.first_words[:-1], shingle_counts),
        np.repeat(widths, shingle_counts),
    )
    hashes = hash_spans(words, *shingles, _SEED)
    return {"key": batch["key"], "fingerprint": _majority_bits(hashes, shingle_counts)}


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes, using one histogram per byte position."""
    bin_offsets = np.repeat(np.arange(len(counts)) * 256, counts)
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=len(counts) * 256).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte_values in hashes.view(np.uint8).reshape(-1, _FINGERPRINT_BITS // 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > counts[:, None], bitorder="little"
    ).view(np.int64)


def _group_fingerprints(hashed: DataFrame, settings: SimHashConfig) -> DataFrame:
    """Return each fingerprint's minimum ``key`` and its group's ``component_id`` and ``leader``."""
    aggregates = F.min("key").alias("key"), F.min("key.doc_id").alias("doc_id")
    unique_fingerprints = materialize(hashed.groupBy("fingerprint").agg(*aggregates))
    return with_component_aggregates(
        unique_fingerprints,
        materialize(
            _link_fingerprints(
                unique_fingerprints.select("fingerprint"), settings
            ).distinct()
        ),
        "fingerprint",
        "link",
        component_id=F.min("doc_id"),
        leader=F.min("key"),
    )


def _link_fingerprints(
    unique_fingerprints: DataFrame, settings: SimHashConfig
) -> DataFrame:
    """Assign a shared ``link`` to fingerprints transitively connected within one tree search."""
    num_partitions = get_shuffle_partitions(unique_fingerprints.sparkSession)
    sharded = _shard_fingerprints(unique_fingerprints, settings).repartition(
        num_partitions, "bucket", "shard"
    )
    trees = materialize(
        map_partitions(
            sharded.sortWithinPartitions("bucket", "shard", "fingerprint"),
            partial(_build_trees, settings.tree_size),
            "bucket long, shard long, shard_bits int, values array<long>, edges array<long>",
        )
    )
    target_shard = F.explode(_shards_within_radius(settings.radius)).alias("shard")
    replicated_trees = trees.select("bucket", target_shard, "values", "edges")
    queries = trees.select("bucket", "shard", F.col("values").alias("queries"))
    joined = replicated_trees.join(
        queries.repartition(num_partitions, "bucket", "shard"), ["bucket", "shard"]
    )
    search = partial(_search_trees, settings.radius)
    return map_partitions(joined, search, "fingerprint long, link long")


def _shard_fingerprints(
    unique_fingerprints: DataFrame, settings: SimHashConfig
) -> DataFrame:
    """Return one row per fingerprint and block pair, with its ``bucket`` and ``shard`` within it."""
    fingerprint = F.col("fingerprint")
    shard_bits = F.col("shard_bits")
    masks = _block_pair_masks(settings.radius + 2)
    buckets_per_mask = 1 + 2 * unique_fingerprints.count() // settings.tree_size
    buckets = (
        F.pmod(F.xxhash64(fingerprint.bitwiseAND(mask)), F.lit(buckets_per_mask))
        * len(masks)
        + mask_index
        for mask_index, mask in enumerate(masks)
    )
    bucketed = unique_fingerprints.select(
        fingerprint, F.explode(F.array(*buckets)).alias("bucket")
    )

    required_bits = F.ceil(F.log2(F.col("count") / settings.tree_size)).cast("int")
    bits_per_bucket = (
        bucketed.groupBy("bucket")
        .count()
        .select("bucket", required_bits.alias("shard_bits"))
    )
    with_shard_bits = join_small_table(
        bucketed, materialize(bits_per_bucket.filter(shard_bits > 0)), "bucket"
    )
    checksum = F.aggregate(
        F.sequence(F.lit(0), F.lit(_FINGERPRINT_BITS - 1), shard_bits),
        F.lit(0).cast("long"),
        lambda acc, shift: acc.bitwiseXOR(
            F.call_function("shiftrightunsigned", fingerprint, shift)
        ),
    )
    shard = F.coalesce(checksum.bitwiseAND(_bit_mask(shard_bits) - 1), F.lit(0))
    return with_shard_bits.withColumn("shard", shard).fillna({"shard_bits": 0})


def _block_pair_masks(num_blocks: int) -> list[int]:
    pairs = combinations(range(num_blocks), 2)
    masks = [
        sum(1 << bit for bit in range(_FINGERPRINT_BITS) if bit % num_blocks in pair)
        for pair in pairs
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _shards_within_radius(radius: int) -> Column:
    """Return the row's shard id and all higher ids within Hamming distance ``radius`` of it."""

    def flip_each_bit(shard: Column) -> Column:
        return F.transform(
            indices(F.col("shard_bits")), lambda bit: shard.bitwiseXOR(_bit_mask(bit))
        )

    def add_neighbors(shards: Column, _: Column) -> Column:
        return F.array_union(shards, F.flatten(F.transform(shards, flip_each_bit)))

    neighbors = F.aggregate(indices(F.lit(radius)), F.array("shard"), add_neighbors)
    return F.filter(neighbors, lambda shard: shard >= F.col("shard"))


def _bit_mask(number: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), number)


def _build_trees(
    tree_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    """Build one BK-tree per shard, or several if the shard exceeds ``tree_size`` or spans batches."""
    for batch in batches:
        values = batch["fingerprint"].to_numpy()
        boundaries = np.union1d(
            *(run_offsets(batch[key].to_numpy()) for key in ("bucket", "shard"))
        )
        starts = [
            s
            for low, high in zip(boundaries, boundaries[1:])
            for s in range(low, high, tree_size)
        ]
        trees = [BKTree.of(chunk) for chunk in np.split(values, starts[1:])]
        yield {
            **{
                key: batch[key].take(starts)
                for key in ("bucket", "shard", "shard_bits")
            },
            "values": [tree.values for tree in trees],
            "edges": [tree.edges for tree in trees],
        }


def _search_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for batch in batches:
        for row in zip(batch["values"], batch["edges"], batch["queries"], strict=True):
            values, edges, queries = (cell.values.to_numpy() for cell in row)
            left, right = BKTree(values, edges).search(queries, radius)
            if (is_different := left != right).any():
                yield _contract_edges(left[is_different], right[is_different])


def _contract_edges(left: np.ndarray, right: np.ndarray) -> ColumnBatch:
    """Reduce the edges to one row per fingerprint, linked to its connected component's minimum."""
    values, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(values))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return {"fingerprint": values, "link": values[roots]}
