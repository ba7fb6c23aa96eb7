"""Best-fit packing of documents into training sequences with an island-model genetic algorithm.

Only documents longer than a sequence are split. Chunks shorter than a sequence are sorted by length
and assigned round-robin to shards (the ``lot`` column), so each shard has about the same length
distribution as the whole dataset and packs about as tightly. Several islands evolve packings of
each shard in separate tasks. Between epochs, a shuffle migrates each island's best packing to the
shard's next island in a ring topology.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimhouse.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from claimhouse.llm.corpus import decodable_text, document_id
from claimhouse.llm.evolution import Island
from claimhouse.llm.tasks import ColumnBatch, map_batches, map_groups
from claimhouse.llm.tokenization import broadcast_tokenizer, encoder_for
from claimhouse.operators.numbering import number_rows
from claimhouse.runtime.scratch import materialize

_PACKINGS_SCHEMA = (
    "lot long, island int, sizes array<int>, bins array<int>, cost array<long>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Parameters for the packing search. Each task handles at most ``lot_pieces`` chunks."""

    lot_pieces: int = 4096
    islands: int = 3
    epochs: int = 3
    generations: int = 24
    population: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.lot_pieces, self.islands, self.epochs, self.population) < 1:
            raise ValueError("A search needs pieces, islands, epochs and a population")


def chunk_documents(
    documents_df: DataFrame, tokenizer: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into chunks of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and the ``ids`` as little-endian unsigned
    32-bit integers. Only a document's first chunk can be shorter than ``capacity``. A null or empty
    text produces one chunk containing only ``end_id``. Rows are processed independently, so null
    IDs and duplicate rows are preserved. Other columns are ignored.
    """
    chunk_fn = partial(
        _chunk_batch,
        broadcast_tokenizer(documents_df.sparkSession, tokenizer),
        end_id,
        capacity,
    )
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        documents_df.select(document_id(), decodable_text()), chunk_fn, schema
    )


def pack_chunks(
    chunks_df: DataFrame, capacity: int, search: PackingConfig = PackingConfig()
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset``, leaving no gaps within a sequence.

    Every ``length`` must be between 1 and ``capacity``. No sequence exceeds the capacity, and no
    shard uses more sequences than best-fit decreasing would. Length ties are broken by row hash, so
    the result is deterministic. Duplicate rows are placed separately. Existing ``sequence_id`` and
    ``offset`` columns are overwritten, others pass through, and empty input produces empty output.
    """
    is_valid_length = F.col("length").between(1, capacity)
    length_error = F.raise_error(f"Every piece needs a length from 1 to {capacity}")
    size = F.when(is_valid_length, F.col("length")).otherwise(length_error).cast("int")
    # Materialize first: row numbering reads its input twice, and tokenizing again is too expensive.
    materialized_df = materialize(
        chunks_df.select(F.struct("*").alias("row"), size.alias("size"))
    )
    is_full = F.col("size") == capacity
    short_count = materialized_df.filter(~is_full).count()
    numbered_df = number_rows(
        materialized_df, ["size", F.xxhash64("row")], "number", first=0
    ).rows

    num_shards = max(1, -(-short_count // search.lot_pieces))
    short_df = numbered_df.filter(~is_full)
    placements_df = _compute_placements(
        _find_best_packings(short_df, num_shards, capacity, search), num_shards
    )
    full_df = numbered_df.filter(is_full).withColumns(
        {"sequence": F.col("number"), "offset": F.lit(0)}
    )
    output_row = F.col("row").withField("sequence_id", F.col("sequence"))
    output_row = output_row.withField("offset", F.col("offset").cast("long"))
    packed_df = short_df.join(placements_df, "number").unionByName(full_df)
    return packed_df.select(output_row.alias("row")).select("row.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        packed_df.groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _chunk_batch(
    tokenizer: Broadcast[str], end_id: int, capacity: int, batch: pa.RecordBatch
) -> ColumnBatch:
    ids, doc_offsets = encoder_for(tokenizer.value).encode(batch["text"], end_id)
    extra_chunks, remainders = np.divmod(np.diff(doc_offsets) - 1, capacity)
    doc_indices = np.repeat(np.arange(len(batch)), extra_chunks + 1)
    chunk_indices = concat_ranges(np.zeros_like(extra_chunks), extra_chunks + 1)
    lengths = np.where(chunk_indices == 0, remainders[doc_indices] + 1, capacity)
    chunk_offsets = lengths_to_offsets(lengths)
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "piece": chunk_indices,
        "start": chunk_offsets[:-1] - doc_offsets[doc_indices],
        "length": lengths,
        "ids": to_binary_array(ids, chunk_offsets),
    }


def _find_best_packings(
    short_df: DataFrame, num_shards: int, capacity: int, search: PackingConfig
) -> DataFrame:
    """Return each shard's best packing as ascending ``sizes`` and their assigned ``bins``.

    Chunk n is at index ``n // num_shards`` in its shard's arrays.
    """
    packings_df = (
        short_df.groupBy((F.col("number") % num_shards).alias("lot"))
        .agg(F.sort_array(F.collect_list("size")).alias("sizes"))
        .withColumn(
            "island", F.explode(F.sequence(F.lit(0), F.lit(search.islands - 1)))
        )
    )
    for epoch in range(search.epochs):
        evolve_fn = partial(_run_epoch, capacity, search, epoch)
        packings_df = map_groups(
            packings_df, ["lot", "island"], evolve_fn, _PACKINGS_SCHEMA
        )
    best_df = packings_df.groupBy("lot").agg(
        F.min(F.struct("cost", "bins", "sizes")).alias("best")
    )
    return best_df.select("lot", "best.sizes", "best.bins")


def _run_epoch(
    capacity: int, search: PackingConfig, epoch: int, residents: pa.Table
) -> ColumnBatch:
    shard_id = residents["lot"][0].as_py()
    island_id = residents["island"][0].as_py()
    sizes = residents["sizes"][0].values.to_numpy()
    island = Island(
        sizes,
        capacity,
        np.random.default_rng([search.seed, shard_id, island_id, epoch]),
    )
    if epoch:
        # Sort for determinism: a retried task may receive its rows in a different order.
        population = [bins.values.to_numpy() for bins in residents["bins"]]
        population.sort(key=np.ndarray.tobytes)
    else:
        population = island.founders(search.population)
    survivors = island.evolve(population, search.population, search.generations)
    output_packings = [*survivors, survivors[0]]
    return {
        "lot": [shard_id] * len(output_packings),
        "island": [island_id] * len(survivors) + [(island_id + 1) % search.islands],
        "sizes": [sizes] * len(output_packings),
        "bins": [packing.astype(np.int32) for packing in output_packings],
        "cost": [island.cost(packing) for packing in output_packings],
    }


def _compute_placements(packings_df: DataFrame, num_shards: int) -> DataFrame:
    """Compute each chunk's ``sequence`` and ``offset``.

    Sequence IDs cannot collide with those of full chunks, as no shard has more bins than chunks.
    """
    chunks_df = packings_df.select(
        "lot", F.posexplode(F.arrays_zip("sizes", "bins"))
    ).select(
        (F.col("pos").cast("long") * num_shards + F.col("lot")).alias("number"),
        (F.col("col.bins").cast("long") * num_shards + F.col("lot")).alias("sequence"),
        F.col("col.sizes").alias("size"),
    )
    running_total = F.sum("size").over(
        Window.partitionBy("sequence").orderBy(F.desc("number"))
    )
    return chunks_df.select(
        "number", "sequence", (running_total - F.col("size")).alias("offset")
    )
