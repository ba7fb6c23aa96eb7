"""Represent the words in a batch of texts as offsets into a single byte buffer."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from claimhouse.llm.arrays import (
    get_bytes_and_offsets,
    lengths_to_offsets,
    translate_bytes,
)

_SPACE = ord(" ")


class WordBuffer(NamedTuple):
    """``text`` holds all words, each followed by one space, and eight bytes of padding.

    ``starts`` holds each word's byte offset and ``first_words`` the index of each text's first
    word. Both have one extra entry marking the end.
    """

    text: np.ndarray
    starts: np.ndarray
    first_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, translation_table: bytes) -> WordBuffer:
        """Normalize texts with ``translation_table`` and split them into words on spaces."""
        data, offsets = get_bytes_and_offsets(texts)
        normalized = translate_bytes(
            np.insert(data, offsets, _SPACE), translation_table
        )
        in_word = normalized != _SPACE
        leading_spaces, word_ends = (
            np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
        )
        text = np.append(
            normalized[1:][in_word[1:] | in_word[:-1]], np.zeros(8, np.uint8)
        )
        first_words = np.searchsorted(leading_spaces, offsets + np.arange(len(offsets)))
        return cls(
            text, lengths_to_offsets(word_ends - leading_spaces + 1), first_words
        )

    def spans(
        self, indices: np.ndarray, count: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte offset and length of the ``count`` words starting at each word index."""
        starts = self.starts[indices]
        return starts, self.starts[indices + count] - starts - 1

    def numbers_at(self, positions: np.ndarray, width: int) -> np.ndarray:
        """Read ``width`` bytes at each position as a little-endian unsigned integer."""
        values = np.ndarray(
            len(self.text) - width + 1, f"<u{width}", self.text, strides=1
        )
        return values[positions].astype(np.uint64, copy=False)
