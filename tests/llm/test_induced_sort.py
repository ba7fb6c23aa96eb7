import tracemalloc
from os.path import commonprefix
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimhouse.llm.induced_sort import sort_suffixes
from claimhouse.llm.spill import SuffixQueue, workspace_in


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("spill")


def assert_matches_naive_sort(spill_dir, text, max_lcp, page_items):
    expected_positions = sorted(range(len(text)), key=lambda i: text[i:])
    expected_lcp = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in zip(expected_positions, expected_positions[1:])
    ]
    with workspace_in(spill_dir.as_uri(), page_items) as workspace:
        positions, lcp = sort_suffixes(
            np.array(text, np.uint16), max(text) + 1, max_lcp, workspace
        )
    assert positions.tolist() == expected_positions
    assert lcp.tolist() == [0, *(min(length, max_lcp) for length in expected_lcp), 0]


@settings(max_examples=120, deadline=None)
@given(
    unit=st.lists(st.integers(1, 3), max_size=40),
    repeats=st.integers(1, 5),
    limit=st.sampled_from([1, 4, 254, 300]),
    page_items=st.sampled_from([24, 10_000]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(
    folder, unit, repeats, limit, page_items
):
    assert_matches_naive_sort(folder, unit * repeats + [0], limit, page_items)


@settings(max_examples=80, deadline=None)
@given(
    runs=st.lists(
        st.tuples(
            st.lists(st.sampled_from([1, 2, 2**15 - 1]), max_size=3), st.integers(1, 12)
        ),
        max_size=8,
    ),
    limit=st.sampled_from([1, 5, 254]),
    page_items=st.sampled_from([8, 40, 100_000]),
)
def test_sorts_repeated_symbols_and_substrings_across_page_boundaries(
    folder, runs, limit, page_items
):
    text = [symbol for unit, repeats in runs for symbol in unit * repeats]
    assert_matches_naive_sort(folder, [*text, 0], limit, page_items)


def test_queue_push_count_is_independent_of_run_length(folder):
    def count_pushes(run_length):
        text = [*np.repeat([3, 1, 4, 2, 5, 1], run_length).tolist(), 0]
        with patch.object(
            SuffixQueue, "push", autospec=True, side_effect=SuffixQueue.push
        ) as push_spy:
            assert_matches_naive_sort(folder, text, 200, 100_000)
        return push_spy.call_count

    assert count_pushes(150) == count_pushes(3)


def test_external_sort_peak_memory_is_below_output_size(folder):
    text = np.append(np.random.default_rng(0).integers(1, 5, 150_000), 0).astype(
        np.uint8
    )
    tracemalloc.start()
    with workspace_in(folder.as_uri(), page_items=4096) as workspace:
        positions = sort_suffixes(text, 5, 50, workspace).positions
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    text_bytes = text.tobytes()
    assert positions.tolist() == sorted(
        range(len(text)), key=lambda i: text_bytes[i : i + 50]
    )
    assert peak_bytes < positions.nbytes
    assert not list(folder.iterdir())


def test_queue_drains_in_bucket_then_fifo_order_across_spill_files(folder):
    with workspace_in(folder.as_uri(), 2) as workspace:
        with patch.object(workspace, "write", wraps=workspace.write) as write_spy:
            queue = SuffixQueue(np.array([0, 2, 5]), 6, 100, workspace)
            for buckets, positions in (
                ([1, 2], [10, 20]),
                ([0, 1, 1], [30, 40, 50]),
                ([0], [60]),
            ):
                queue.push(
                    np.array(buckets), np.array(positions), np.array(positions) // 10
                )
            popped = [pair for block in queue.drain() for pair in zip(*block)]
    assert popped == [(30, 3), (60, 6), (10, 1), (40, 4), (50, 5), (20, 2)]
    assert write_spy.call_count == 2
