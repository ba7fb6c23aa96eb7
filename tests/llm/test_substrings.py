import hashlib
import random
from collections import Counter
from unittest.mock import patch

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from claimhouse.llm import queries, substrings
from claimhouse.llm.arrays import lengths_to_offsets
from claimhouse.llm.substrings import SubstringDedupConfig, remove_duplicate_substrings
from claimhouse.llm.tasks import BATCH_BYTES_CONFIG_KEY
from claimhouse.llm.winnowing import winnow
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import assert_same_rows, session_settings


def assert_matches_brute_force(documents_df, rows, config):
    doc_ids, texts = zip(*rows)
    expected = brute_force.remove_duplicate_spans(texts, config.min_bytes)
    actual = remove_duplicate_substrings(documents_df, config).collect()
    assert Counter(
        (r.doc_id, tuple(map(tuple, r.spans)), r.kept) for r in actual
    ) == Counter(
        (doc_id, tuple(spans), deduplicated)
        for doc_id, (spans, deduplicated) in zip(doc_ids, expected)
    )


@settings(max_examples=200, deadline=None)
@given(texts=st.lists(st.text("ab", max_size=40), min_size=1), gram=st.integers(1, 6))
def test_winnowing_assigns_each_window_to_one_segment_with_content_defined_fingerprint(
    texts, gram
):
    symbols = np.frombuffer("".join(texts).encode(), np.uint8)
    segments = winnow(
        symbols, lengths_to_offsets([len(text) for text in texts]), gram, 6
    )
    fingerprints, window_counts = {}, Counter()
    for text_index, start, length, fingerprint, may_repeat in zip(*segments):
        windows = brute_force.sliding_windows(
            texts[text_index][start : start + length], 6
        )
        assert may_repeat or len(set(windows)) == len(windows)
        assert all(
            fingerprints.setdefault(window, fingerprint) == fingerprint
            for window in windows
        )
        window_counts.update(
            (text_index, start + offset) for offset in range(len(windows))
        )
    assert window_counts == Counter(
        (n, offset) for n, text in enumerate(texts) for offset in range(len(text) - 5)
    )


def test_deduplication_matches_brute_force_on_sample_table(spark, small_dir, sample):
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, (spans, deduplicated) in zip(
            sample["doc_id"],
            [len(text.encode()) for text in sample["text"]],
            brute_force.remove_duplicate_spans(sample["text"], 200),
        )
    ]
    assert_same_rows(queries.repeats_removed(spark, small_dir), expected)


def test_handles_length_threshold_overlaps_and_document_boundaries(spark):
    at_threshold, below_threshold, split_text = (
        generate_prose(n).replace("é", "e")[: 200 - n % 2] for n in (0, 1, 2)
    )
    texts = [
        *(
            f"{separator}{at_threshold}{separator}{below_threshold}{separator}"
            for separator in "12"
        ),
        *(split_text[:100], split_text[100:], split_text),
        *("y" * 200, "z" * 201, generate_prose(3)[:150] * 3),
    ]
    rows = list(enumerate(texts))
    has_duplicates = [
        bool(spans) for spans, _ in brute_force.remove_duplicate_spans(texts, 200)
    ]
    assert has_duplicates == [True, True, False, False, False, False, True, True]
    assert_matches_brute_force(
        documents(spark, rows, partitions=1), rows, SubstringDedupConfig()
    )


def test_result_is_unchanged_with_small_size_limits_and_skewed_anchor(spark):
    rng = random.Random(0)

    def generate_noise():
        return "".join(rng.choices("abc", k=rng.randrange(14)))

    rows = [
        (n, f"{generate_noise()}a line that all share{generate_noise()}")
        for n in range(120)
    ]
    repeated_spans_patch = patch.object(
        substrings, "_repeated_spans", wraps=substrings._repeated_spans
    )
    with session_settings(
        spark, {BATCH_BYTES_CONFIG_KEY: "300"}
    ), repeated_spans_patch as repeated_spans_spy:
        assert_matches_brute_force(
            documents(spark, rows), rows, SubstringDedupConfig(26, 1500, 256)
        )
    assert repeated_spans_spy.call_count > 1


def test_anchor_stays_in_one_shard_when_aqe_splits_skewed_join(spark):
    rng = random.Random(1)
    suffixes = ["".join(rng.choices("abcd", k=12)) for _ in range(900)]
    rows = [(n, f"a line that all share{suffix}") for n, suffix in enumerate(suffixes)]
    skew_join_settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "0.1",
    }
    with session_settings(spark, skew_join_settings):
        assert_matches_brute_force(
            documents(spark, rows), rows, SubstringDedupConfig(26)
        )


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents):
    assert_matches_brute_force(odd_documents, EDGE_CASE_ROWS, SubstringDedupConfig())
    assert remove_duplicate_substrings(no_documents).collect() == []
