"""Benchmark decontamination by winnowing: find every span of words shared with a benchmark item.

Documents and items are winnowed identically, so a shared window yields the same fingerprint in
both. Fingerprints are joined, each candidate is expanded to the windows that selected it, and those
are compared exactly, so there are no false negatives and hash collisions cause no false positives.
A fixed-size Bloom filter prunes most training fingerprints before the join; a very large benchmark
only makes the filter less selective.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimhouse.llm.arrays import to_binary_array, lengths_to_offsets, concat_ranges
from claimhouse.llm.corpus import (
    document_key,
    join_document_results,
    with_document_key,
    text_or_empty,
)
from claimhouse.llm.expressions import let
from claimhouse.llm.tasks import ColumnBatch, map_batches
from claimhouse.llm.winnowing import HASH_MULTIPLIER, winnow
from claimhouse.llm.words import WordBuffer
from claimhouse.runtime.scratch import materialize

WINDOW_WORDS = 10

# Lowercase ASCII letters and replace non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

# The Bloom filter has 2**20 64-bit words and is indexed by the middle bits of a fingerprint.
_FILTER_WORDS = 2**20
_WORD_SHIFT = 22
_BIT_SHIFT = 16

_SEGMENT_TYPE = "struct<fingerprint: long, width: int, start: long, words: binary>"


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, overlapping ``spans`` and matching ``item_ids``.

    Words are runs of digits, case-insensitive ASCII letters and non-ASCII characters. A span is a
    maximal run of words (zero-based, end-exclusive) covered by matches of ``window_size``
    consecutive words of an item, or of the whole item if it is shorter.

    ``benchmark`` has ``item_id`` and ``text``. Null text has no words and never matches. Item ids
    are deduplicated and sorted as strings; an item with a null id produces spans but is not listed.
    Duplicate documents and documents that share an id each get their own row. Other columns are
    ignored. Empty input returns no rows, and an empty benchmark produces no spans.
    """
    word_counts, overlaps = _scan(documents, benchmark, window_size)
    overlap_cols = (
        F.coalesce(name, F.array()).alias(name) for name in ("spans", "item_ids")
    )
    return word_counts.join(overlaps, "key", "left").select(
        "key.doc_id", "n_words", *overlap_cols
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_size: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents for which ``find_overlaps`` finds a match, preserving the input columns."""
    contaminated_keys = materialize(
        _scan(documents, benchmark, window_size)[1].select("key")
    )
    return join_document_results(
        with_document_key(documents), contaminated_keys, "left_anti"
    ).select("document.*")


def _scan(
    documents: DataFrame, benchmark: DataFrame, window_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return ``n_words`` for every row, and the overlaps for each ``key`` with a match."""
    if window_size < 1:
        raise ValueError("A window has at least one word")
    items = benchmark.select(
        F.col("item_id").cast("string").alias("key"), text_or_empty()
    )
    all_widths_df = _fingerprint_texts(items, range(1, window_size + 1)).select(
        "*", F.inline("stretches")
    )
    is_target_width = F.col("width") == F.least("n_words", F.lit(window_size))
    item_fingerprints = materialize(
        all_widths_df.filter(is_target_width).drop("stretches")
    )

    widths = sorted(
        width for (width,) in item_fingerprints.select("width").distinct().collect()
    ) or [window_size]
    texts = documents.select(document_key(), text_or_empty())
    doc_fingerprints = materialize(
        _fingerprint_texts(texts, widths, _broadcast_filter(item_fingerprints))
    )
    candidates = doc_fingerprints.select("key", F.inline("stretches")).join(
        item_fingerprints, "fingerprint", "left_semi"
    )

    item_windows = (
        _expand_to_windows(item_fingerprints)
        .select("window", F.col("key").alias("item_id"))
        .distinct()
    )
    overlaps = (
        _expand_to_windows(candidates)
        .join(item_windows, "window")
        .groupBy("key")
        .agg(
            _merge_consecutive_positions(F.flatten(F.collect_set("positions"))).alias(
                "spans"
            ),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return doc_fingerprints.drop("stretches"), overlaps


def _fingerprint_texts(
    texts: DataFrame, widths: Sequence[int], wanted: Broadcast[np.ndarray] | None = None
) -> DataFrame:
    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, n_words long, stretches array<{_SEGMENT_TYPE}>"
    return map_batches(texts, partial(_winnow_words, widths, wanted), schema)


def _broadcast_filter(item_fingerprints: DataFrame) -> Broadcast[np.ndarray]:
    """Broadcast a fixed-size 8 MiB Bloom filter with one bit set per benchmark fingerprint."""
    word_idx = (
        F.shiftright("fingerprint", _WORD_SHIFT)
        .bitwiseAND(_FILTER_WORDS - 1)
        .alias("word")
    )
    bit_idx = F.shiftright("fingerprint", _BIT_SHIFT).bitwiseAND(63).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_idx)
    nonzero_words = (
        item_fingerprints.groupBy(word_idx)
        .agg(F.bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(_FILTER_WORDS, np.int64)
    bitmap[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return item_fingerprints.sparkSession.sparkContext.broadcast(bitmap)


def _expand_to_windows(segments: DataFrame) -> DataFrame:
    """Explode each fingerprint into the windows that selected it, with text and ``positions``."""
    width, step = F.col("width"), F.col("step")
    window_start = F.col("start") + step
    return (
        segments.withColumn("words", F.split(F.col("words").cast("string"), " +"))
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.size("words") - width)))
        .select(
            "key",
            F.array_join(F.slice("words", step + 1, width), " ").alias("window"),
            F.sequence(window_start, window_start + width - 1).alias("positions"),
        )
    )


def _merge_consecutive_positions(positions: Column) -> Column:
    def to_spans(sorted_positions: Column) -> Column:
        starts = F.filter(
            sorted_positions,
            lambda pos, i: ~F.get(sorted_positions, i - 1).eqNullSafe(pos - 1),
        )
        inclusive_ends = F.filter(
            sorted_positions,
            lambda pos, i: ~F.get(sorted_positions, i + 1).eqNullSafe(pos + 1),
        )
        ends = F.transform(inclusive_ends, lambda pos: pos + 1)
        return F.arrays_zip(starts, ends).cast("array<struct<start: long, end: long>>")

    return let(F.sort_array(F.array_distinct(positions)), to_spans)


def _winnow_words(
    widths: Sequence[int], wanted: Broadcast[np.ndarray] | None, batch: pa.RecordBatch
) -> ColumnBatch:
    words = WordBuffer.of(batch["text"], _NORMALIZATION_TABLE)
    hashes = _hash_words(words)
    word_offsets = words.first_words
    candidates = []
    for width in widths:
        row, start, length, fingerprint, _ = winnow(
            hashes, word_offsets, (width + 1) // 2, width
        )
        keep_idx = (
            np.arange(len(row))
            if wanted is None
            else _probe_filter(wanted.value, fingerprint)
        )
        candidates.append(
            (
                row[keep_idx],
                start[keep_idx],
                length[keep_idx],
                fingerprint[keep_idx],
                [width] * len(keep_idx),
            )
        )
    columns = np.hstack([np.array(part, np.int64) for part in candidates])
    row, start, length, fingerprint, width = columns[
        :, np.argsort(columns[0], kind="stable")
    ]

    byte_starts, byte_lengths = words.spans(word_offsets[row] + start, length)
    texts = to_binary_array(
        words.text[concat_ranges(byte_starts, byte_lengths)],
        lengths_to_offsets(byte_lengths),
    )
    segments = pa.StructArray.from_arrays(
        [fingerprint, width, start, texts], ["fingerprint", "width", "start", "words"]
    )
    row_offsets = np.searchsorted(row, np.arange(len(batch) + 1))
    return {
        "key": batch["key"],
        "n_words": np.diff(word_offsets),
        "stretches": pa.ListArray.from_arrays(row_offsets, segments),
    }


def _hash_words(words: WordBuffer) -> np.ndarray:
    """Hash each word's length and first and last 8 bytes. Collisions only cost a comparison."""
    starts = words.starts[:-1]
    lengths = np.diff(words.starts) - 1
    hashes = words.numbers_at(starts, 8) & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    long_word_idx = np.flatnonzero(lengths > 8)
    suffixes = words.numbers_at(starts[long_word_idx] + lengths[long_word_idx] - 8, 8)
    hashes[long_word_idx] += suffixes * (2 * lengths[long_word_idx].view(np.uint64) + 1)
    hashes *= np.uint64(HASH_MULTIPLIER)
    return hashes ^ hashes >> 32


def _probe_filter(bitmap: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    filter_words = bitmap[fingerprints >> _WORD_SHIFT & _FILTER_WORDS - 1]
    return np.flatnonzero(filter_words >> (fingerprints >> _BIT_SHIFT & 63) & 1)
