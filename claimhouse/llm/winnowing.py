"""Winnowing (Schleimer, Wilkerson and Aiken, 2003): the minimum k-gram hash of every window.

A window's fingerprint depends only on its content, so two texts that share a window always share
its fingerprint. Adjacent windows usually have the same fingerprint, so few need to be stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from claimhouse.llm.arrays import concat_ranges

HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Number of windows hashed at a time, chosen so that intermediate arrays fit in the CPU cache.
_BLOCK_SIZE = 2**14


class FingerprintRuns(NamedTuple):
    """Runs of consecutive windows with the same fingerprint. Each window is in exactly one run.

    Two windows in the same run can be equal only if ``may_recur`` is set.
    """

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    fingerprint: np.ndarray
    may_recur: np.ndarray


def winnow(
    symbols: np.ndarray, offsets: np.ndarray, gram: int, window: int
) -> FingerprintRuns:
    """Compute the fingerprint runs of the texts in ``symbols``, delimited by ``offsets``.

    ``start`` is relative to the beginning of its text. A run has at most ``window`` windows, and a
    text shorter than one window has no runs.
    """
    minima = np.zeros(len(symbols), np.uint64)
    ends_in_minimum = np.zeros(len(symbols) + 1, bool)
    for start in range(0, len(symbols) - window + 1, _BLOCK_SIZE):
        hashes = _ngram_hashes(symbols[start : start + _BLOCK_SIZE + window - 1], gram)
        block_minima = _sliding_minima(hashes, window - gram + 1)
        minima[start : start + len(block_minima)] = block_minima
        ends_in_minimum[start : start + len(block_minima)] = (
            block_minima == hashes[window - gram :]
        )

    window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_boundary = np.zeros(len(symbols) + 1, bool)
    np.not_equal(minima[1:], minima[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = is_boundary[window_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    text_ids = np.repeat(
        np.arange(len(window_ends)), np.diff(np.searchsorted(boundaries, offsets))
    )

    run_counts = np.where(
        boundaries[:-1] < window_ends[text_ids], -(-np.diff(boundaries) // window), 0
    )
    segment_ids = np.repeat(np.arange(len(run_counts)), run_counts)
    starts = boundaries[segment_ids] + window * concat_ranges(
        np.zeros_like(run_counts), run_counts
    )
    stops = np.minimum(boundaries[segment_ids + 1], starts + window)
    ends_in_minimum[starts] = False
    return FingerprintRuns(
        text=text_ids[segment_ids],
        start=starts - offsets[text_ids[segment_ids]],
        length=stops - starts + window - 1,
        fingerprint=minima[starts].view(np.int64),
        may_recur=np.logical_or.reduceat(
            ends_in_minimum, np.ravel([starts, stops], "F")
        )[::2],
    )


def _ngram_hashes(symbols: np.ndarray, gram: int) -> np.ndarray:
    hashes = symbols.astype(np.uint64)
    for span_length, step in _doubling_steps(gram):
        extended = hashes[:-step] * np.uint64(pow(HASH_MULTIPLIER, span_length, 2**64))
        hashes = np.add(extended, hashes[step:], out=extended)
    return hashes


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    for _, step in _doubling_steps(width):
        values = np.minimum(values[:-step], values[step:])
    return values


def _doubling_steps(width: int) -> Iterator[tuple[int, int]]:
    """Yield (span length, step) pairs that grow a span to ``width`` by merging shifted copies."""
    span_length = 1
    while span_length < width:
        step = min(span_length, width - span_length)
        yield span_length, step
        span_length += step
