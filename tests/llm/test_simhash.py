import random
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimhouse.llm import bktree, queries, simhash
from claimhouse.llm.bktree import BKTree
from claimhouse.llm.simhash import (
    SimHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, make_numbered_documents, generate_prose
from tests.support import assert_same_rows, make_df


def to_signed_int64(values):
    return np.array(values, np.uint64).view(np.int64)


def expected_groups(rows, radius=2):
    fingerprints = [(doc_id, brute_force.simhash(text)) for doc_id, text in rows]
    group_ids = brute_force.connected_components(fingerprints, radius)
    return [
        (doc_id, fingerprint, group_ids[fingerprint])
        for doc_id, fingerprint in fingerprints
    ]


def clustered_fingerprints():
    """Generate a dense fingerprint cluster, a chain with distant endpoints, and unrelated values."""
    rng = random.Random(3)
    center = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    cluster = [
        center ^ sum(1 << bit for bit in rng.sample(range(40, 64), 5))
        for _ in range(150)
    ]
    for bit in range(0, 24, 2):
        chain.append(chain[-1] ^ 3 << bit)
    return sorted({0, 1, *cluster, *chain, *(rng.getrandbits(64) for _ in range(40))})


@pytest.mark.parametrize("radius", [0, 2, 5, 64])
def test_bktree_radius_search_matches_brute_force(radius):
    values = clustered_fingerprints()
    indexed_values = values[::2]
    query_values = values[::3]
    matches = BKTree.of(to_signed_int64(indexed_values)).search(
        to_signed_int64(query_values), radius
    )
    pairs = sorted(zip(*(side.view(np.uint64).tolist() for side in matches)))
    assert pairs == [
        (a, b)
        for a in query_values
        for b in indexed_values
        if (a ^ b).bit_count() <= radius
    ]


def test_bktree_search_prunes_most_nodes():
    values = np.random.default_rng(0).integers(-(2**63), 2**63, 2000)
    tree = BKTree.of(values)
    with patch.object(bktree, "_distances", wraps=bktree._distances) as distances_spy:
        tree.search(values[:100], 2)
    assert (
        sum(len(call.args[0]) for call in distances_spy.call_args_list)
        < 0.06 * 100 * 2000
    )


def test_groups_match_brute_force_on_sample_table(spark, small_dir, sample):
    groups = expected_groups(zip(sample["doc_id"], sample["text"]))
    expected = [
        (doc_id, f"{fingerprint:016x}", group) for doc_id, fingerprint, group in groups
    ]
    assert_same_rows(queries.near_duplicates(spark, small_dir), expected)


def test_splitting_oversized_buckets_preserves_connected_components(
    spark, no_documents
):
    values = clustered_fingerprints()
    fingerprints_df = make_df(
        spark, doc_id=list(range(len(values))), fingerprint=to_signed_int64(values)
    )
    fingerprints_df = fingerprints_df.select(
        F.struct("doc_id").alias("key"), "fingerprint"
    )
    with patch.object(simhash, "fingerprints", return_value=fingerprints_df):
        groups_df = find_near_duplicate_groups(no_documents, SimHashConfig(tree_size=8))
    group_ids = brute_force.connected_components(list(enumerate(values)), 2)
    assert 50 < len(set(group_ids.values())) < len(values) - 30
    assert_same_rows(
        groups_df.drop("fingerprint"), list(enumerate(map(group_ids.get, values)))
    )


def test_keeps_one_document_per_near_duplicate_group(spark):
    long_text = generate_prose(0, words=3000)
    texts = [
        generate_prose(1),
        long_text + " more",
        long_text.upper().replace("É", "é"),
        long_text,
        generate_prose(2),
    ]
    deduplicated_df = drop_near_duplicates(make_numbered_documents(spark, texts))
    assert_same_rows(deduplicated_df, [(n, texts[n]) for n in (0, 1, 4)])


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    expected = [
        (i, to_signed_int64(value).item(), group)
        for i, value, group in expected_groups(EDGE_CASE_ROWS)
    ]
    assert_same_rows(find_near_duplicate_groups(odd_documents), expected)
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [*EDGE_CASE_ROWS[1:3], *EDGE_CASE_ROWS[4:6], *EDGE_CASE_ROWS[9:]],
    )
    assert find_near_duplicate_groups(no_documents).collect() == []
