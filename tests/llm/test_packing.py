import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from claimhouse.llm import packing, queries
from claimhouse.llm.evolution import Island
from claimhouse.llm.packing import (
    PackingConfig,
    assemble_sequences,
    chunk_documents,
    pack_chunks,
)
from claimhouse.llm.queries import PACKING_TOKENIZER
from claimhouse.runtime.scratch import materialize
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS
from tests.support import assert_same_rows, make_df, rows_of

# Best-fit decreasing uses 11 bins of capacity 100 for these sizes; the optimum is 9.
HARD_SIZES = [51] * 6 + [27] * 6 + [26] * 6 + [23] * 12


def split_into_pieces(doc_id, text, capacity):
    token_ids = np.array(brute_force.token_ids(PACKING_TOKENIZER, text), "<u4")
    end_offsets = range(
        (len(token_ids) - 1) % capacity + 1, len(token_ids) + 1, capacity
    )
    for chunk_index, stop in enumerate(end_offsets):
        start = max(stop - capacity, 0)
        yield doc_id, chunk_index, start, stop - start, token_ids[start:stop].tobytes()


def validated_sequence_lengths(packed_df, capacity):
    """Return the token count per sequence, asserting there are no gaps, overlaps or overflows."""
    sequence_lengths = Counter()
    for row in sorted(packed_df.collect(), key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sequence_lengths


def test_packs_sample_table_with_minimal_padding(spark, small_dir, sample):
    rows = zip(sample["doc_id"], sample["text"])
    expected = [
        (*chunk[:-1], zlib.crc32(chunk[-1]))
        for row in rows
        for chunk in split_into_pieces(*row, 1024)
    ]
    packed_df = materialize(queries.packed_pieces(spark, small_dir))
    assert_same_rows(packed_df.drop("sequence_id", "offset"), expected)
    sequence_lengths = validated_sequence_lengths(packed_df, 1024)
    assert len(sequence_lengths) <= sequence_lengths.total() / 1024 * 1.02


def test_island_model_beats_best_fit_decreasing_per_batch_and_is_deterministic(spark):
    sizes = np.array(HARD_SIZES)
    island = Island(sizes, 100, np.random.default_rng(0))
    assert island.cost(island.founders(1)[0])[0] == 11

    chunks_df = make_df(spark, length=HARD_SIZES * 3, number=list(range(90)))
    packed_df = materialize(pack_chunks(chunks_df, 100, PackingConfig(lot_pieces=30)))
    assert len(validated_sequence_lengths(packed_df, 100)) == 3 * 9
    assert_same_rows(
        pack_chunks(chunks_df.repartition(5), 100, PackingConfig(lot_pieces=30)),
        rows_of(packed_df),
    )


def test_crossover_injects_full_bins_and_reinserts_displaced_items_by_best_fit():
    island = Island(np.array([6, 4, 5, 5, 3, 7]), 10, np.random.default_rng(0))
    receiver = np.array([0, 1, 1, 2, 0, 3])
    donor = np.array([0, 0, 1, 2, 3, 4])
    child = island.cross(receiver, donor)
    assert child[0] == child[1] and island.fills(child).tolist() == [10, 10, 10]


def test_best_packing_migrates_to_next_island():
    island_table = pa.table({"lot": [0], "island": [2], "sizes": [HARD_SIZES]})
    next_population = packing._run_epoch(100, PackingConfig(islands=3), 0, island_table)
    assert next_population["island"][-1] == 0 and set(
        next_population["island"][:-1]
    ) == {2}
    assert next_population["cost"][-1] == min(next_population["cost"])


@settings(max_examples=60, deadline=None)
@given(
    sizes=st.lists(st.integers(1, 40), min_size=1, max_size=60), seed=st.integers(0, 99)
)
def test_evolution_keeps_packings_valid_and_never_increases_best_cost(sizes, seed):
    island = Island(np.array(sizes), 40, np.random.default_rng(seed))
    initial_population = island.founders(3)
    final_population = island.evolve(initial_population, 3, generations=10)
    assert island.cost(final_population[0]) <= min(map(island.cost, initial_population))
    for bin_loads in map(
        island.fills,
        [*final_population, island.mutate(island.cross(*initial_population[1:]))],
    ):
        assert (
            bin_loads.sum() == sum(sizes)
            and 0 < bin_loads.min()
            and bin_loads.max() <= 40
        )


def test_edge_case_rows_round_trip_through_packed_sequences(odd_documents):
    chunks_df = chunk_documents(odd_documents, PACKING_TOKENIZER, 2, 500)
    clashing_columns = {
        name: F.lit(name) for name in ("row", "size", "number", "copies", "offset")
    }
    sequences = assemble_sequences(
        pack_chunks(chunks_df.withColumns(clashing_columns), 500)
    ).collect()
    actual = Counter(
        (doc_id, row.ids[4 * start : 4 * stop])
        for row in sequences
        for doc_id, start, stop in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], 500]
        )
    )
    assert actual == Counter(
        (chunk[0], chunk[-1])
        for row in EDGE_CASE_ROWS
        for chunk in split_into_pieces(*row, 500)
    )


def test_handles_empty_input_and_full_chunks_and_rejects_invalid_lengths(
    spark, no_documents
):
    assert queries.build_packing_plan(no_documents).collect() == []
    assert (
        len(
            validated_sequence_lengths(pack_chunks(make_df(spark, length=[8, 8]), 8), 8)
        )
        == 2
    )
    with pytest.raises(PySparkException, match="length from 1 to 8"):
        pack_chunks(make_df(spark, length=[9, None]), 8)
