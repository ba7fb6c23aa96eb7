"""Batch tokenization that encodes each distinct word only once.

A BPE tokenizer pre-tokenizes text into words and then encodes each word independently. A text can
therefore be split at any guaranteed pre-tokenization boundary. Concatenating the token ids of the
fragments, most of which are already cached, gives exactly the token ids of the full text.
"""

from __future__ import annotations

import os
import string
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from claimhouse.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    lengths_to_offsets,
    translate_bytes,
)

# Binary format of serialized token ids.
ID_TYPE = np.dtype("<u4")

_MAX_CACHE_BYTES = 24 * 2**20
_FRAGMENTS_PER_CALL = 256

_LETTER, _WORD_START, _VISIBLE = 1, 2, 4
# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_BYTE_CLASSES = bytes(
    _LETTER * (chr(byte) in string.ascii_letters)
    | _WORD_START
    * (chr(byte).isalnum() if byte < 0x80 else byte not in _UNICODE_SPACE_LEAD_BYTES)
    | _VISIBLE * (0x20 < byte < 0x7F)
    for byte in range(256)
)

# Contains every kind of fragment boundary, to check that a tokenizer splits at all of them.
_PROBE_TEXT = (
    "It's one of the words, e.g. Éa.\nIn the U.S.,  1,200 of \n them...\nend\n7 ü"
)


def broadcast_tokenizer(spark: SparkSession, file: str) -> Broadcast[str]:
    """Broadcast a tokenizer's JSON file. A bare file name is resolved against TOKENIZER_DIR.

    The broadcast size depends only on the vocabulary, not on the data.
    """
    path = (
        Path(file) if os.path.dirname(file) else Path(os.environ["TOKENIZER_DIR"], file)
    )
    return spark.sparkContext.broadcast(path.read_text(encoding="utf-8"))


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> BatchEncoder:
    """Return the per-process encoder for a tokenizer, reusing its cache across tasks."""
    return BatchEncoder(Tokenizer.from_str(definition))


class BatchEncoder:
    """Produces the same ids as the tokenizer in bounded memory, without adding special tokens."""

    def __init__(
        self, tokenizer: Tokenizer, cached_bytes: int = _MAX_CACHE_BYTES
    ) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._cached_bytes = cached_bytes
        self._known = self._known_ids = pa.array([], pa.large_binary())
        probe = pa.array([_PROBE_TEXT])
        text_ids, fragment_ids = (
            get_bytes_and_offsets(self._tokenize(t))[0]
            for t in (probe, _split_into_fragments(probe)[0])
        )
        self._splits_at_cuts = np.array_equal(text_ids, fragment_ids)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids, with ``end_id`` after each text, and the offset of each text."""
        if self._splits_at_cuts:
            fragments, fragment_offsets = _split_into_fragments(texts)
        else:
            fragments = texts.cast(pa.large_binary())
            fragment_offsets = np.arange(len(texts) + 1)
        encoded = fragments.dictionary_encode()
        data, byte_offsets = get_bytes_and_offsets(
            self._ids_of(encoded.dictionary).take(encoded.indices)
        )
        offsets = byte_offsets[fragment_offsets] // ID_TYPE.itemsize
        ids = np.insert(data.view(ID_TYPE), offsets[1:], end_id)
        return ids, offsets + np.arange(len(offsets))

    def _ids_of(self, unique_fragments: pa.Array) -> pa.Array:
        positions = (
            pc.index_in(self._known, value_set=unique_fragments)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(positions >= 0)
        cache_indices = np.full(len(unique_fragments), -1)
        cache_indices[positions[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))

        uncached = unique_fragments.take(misses)
        self._known = pa.concat_arrays([self._known, uncached])
        self._known_ids = pa.concat_arrays([self._known_ids, self._tokenize(uncached)])
        ids = self._known_ids.take(cache_indices)
        # Frequent words tend to be cached early, so evict the newest entries when full.
        while self._known.nbytes + self._known_ids.nbytes > self._cached_bytes:
            new_size = len(self._known) * 7 // 8
            self._known, self._known_ids = (
                self._known[:new_size],
                self._known_ids[:new_size],
            )
        return ids

    def _tokenize(self, fragments: pa.Array) -> pa.Array:
        ids = [np.empty(0, ID_TYPE)]
        counts = [np.empty(0, np.int64)]
        for start in range(0, len(fragments), _FRAGMENTS_PER_CALL):
            words = fragments.slice(start, _FRAGMENTS_PER_CALL).cast(pa.large_string())
            words = words.to_numpy(zero_copy_only=False).tolist()
            encoded = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoded.ids, ID_TYPE))
            counts.append(
                np.bincount(np.array(encoded.word_ids, int), minlength=len(words))
            )
        return to_binary_array(
            np.concatenate(ids), lengths_to_offsets(np.concatenate(counts))
        )


def _split_into_fragments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into fragments and return them with the fragment offset of each text.

    Boundaries fall before a word's leading space, between a letter and a full stop or comma, and
    between a single newline and a word.
    """
    data, offsets = get_bytes_and_offsets(texts)
    flags = translate_bytes(data, _BYTE_CLASSES)
    starts_word = flags & _WORD_START != 0
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & starts_word[1:]
    is_boundary[1:-1] |= (flags[:-1] & _LETTER != 0) & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[2:-1] |= (
        (flags[:-2] & _VISIBLE != 0) & (data[1:-1] == ord("\n")) & starts_word[2:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)
