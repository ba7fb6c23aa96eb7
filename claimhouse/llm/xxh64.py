"""Vectorized XXH64 for short spans, which is much faster than one library call per span."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import xxhash

from claimhouse.llm.arrays import run_offsets
from claimhouse.llm.words import WordBuffer

# The five primes of the XXH64 specification, and the minimum input length processed in stripes.
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5
_STRIPE_BYTES = 32


def hash_spans(
    words: WordBuffer, starts: np.ndarray, lengths: np.ndarray, seed: int
) -> np.ndarray:
    """Hash each span of ``words.text``, vectorizing over short spans of equal length."""
    hashes = np.empty(len(starts), np.uint64)
    capped_lengths = np.minimum(lengths, _STRIPE_BYTES).astype(np.uint8)
    order = capped_lengths.argsort(kind="stable")
    group_offsets = run_offsets(capped_lengths[order])
    for start, end in pairwise(group_offsets):
        group = order[start:end]
        if (length := int(capped_lengths[group[0]])) < _STRIPE_BYTES:
            hashes[group] = _hash_short(words, starts[group], length, seed)
        else:
            text, spans = words.text.tobytes(), zip(
                starts[group].tolist(), lengths[group].tolist()
            )
            hashes[group] = [
                xxhash.xxh64_intdigest(text[pos : pos + n], seed) for pos, n in spans
            ]
    return hashes


def _hash_short(
    words: WordBuffer, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    state = np.full(len(starts), seed + _P5 + length, np.uint64)
    for offset in range(0, length - 7, 8):
        state ^= _rotate_left(words.numbers_at(starts + offset, 8) * _P2, 31) * _P1
        state = _rotate_left(state, 27) * _P1 + _P4
    if length % 8 >= 4:
        state ^= words.numbers_at(starts + length // 8 * 8, 4) * _P1
        state = _rotate_left(state, 23) * _P2 + _P3
    for offset in range(length // 4 * 4, length):
        state ^= words.numbers_at(starts + offset, 1) * _P5
        state = _rotate_left(state, 11) * _P1
    state = (state ^ state >> 33) * _P2
    state = (state ^ state >> 29) * _P3
    return state ^ state >> 32


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << bits | values >> 64 - bits
