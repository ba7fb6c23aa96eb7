"""Exact substring deduplication: remove every long byte string that occurs more than once.

A suffix array finds duplicates within one shard, so sharding must co-locate all copies of a
string. Every window of ``min_bytes`` has an *anchor*, its winnowing fingerprint, and consecutive
windows with the same anchor form a *passage*. Equal windows have equal anchors, so a passage with
a unique anchor contains no duplicates and is never shuffled. The rest are sharded by anchor.
Identical passages are already known to be duplicates, so a shard receives only one copy, for its
other passages to match against. If a skewed anchor still has too many distinct passages for one
shard, they are searched recursively as a separate corpus, with anchors from longer n-grams.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimhouse.llm.arrays import get_bytes_and_offsets, run_offsets
from claimhouse.llm.corpus import document_key, join_document_results, text_or_empty
from claimhouse.llm.induced_sort import sort_suffixes
from claimhouse.llm.spill import Workspace, workspace_in
from claimhouse.llm.tasks import ColumnBatch, map_batches, map_partitions
from claimhouse.llm.winnowing import winnow
from claimhouse.runtime.files import HadoopPath
from claimhouse.runtime.scratch import materialize, releasing_shuffles, scratch_location
from claimhouse.runtime.session import get_shuffle_partitions

# Shard text encoding: 0 terminates the text, 1 terminates a passage, and byte values start at 2.
_SEPARATOR, _FIRST_BYTE, _ALPHABET = 1, 2, 258

_DIGEST_BYTES = 16
_PASSAGE_DTYPE = np.dtype([("digest", f"V{_DIGEST_BYTES}"), ("start", np.int64)])
_PASSAGES_PER_BATCH = 2**14


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Minimum duplicate length and resource limits. Only ``min_bytes`` affects results.

    A shard is closed at ``shard_bytes``. Each array and queue used to sort it keeps at most
    ``memory_items`` entries in memory and spills the rest to the shared checkpoint folder.
    """

    min_bytes: int = 200
    shard_bytes: int = 2**23
    memory_items: int = 2**21

    def __post_init__(self) -> None:
        if min(self.min_bytes, self.shard_bytes, self.memory_items) < 1:
            raise ValueError("All sizes must be positive")


def remove_duplicate_substrings(
    documents: DataFrame, search: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once.

    Returns, for every row, ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and the ``kept``
    bytes, which may end inside a character. All occurrences are removed, including overlapping
    ones and those in the same text, and matches never cross document boundaries. Null text is
    treated as empty. Duplicate rows count as separate occurrences, null and duplicate ids make no
    difference, and other columns are ignored. Empty input returns no rows.
    """
    texts = documents.select(
        document_key(), text_or_empty().cast("binary").alias("text")
    )
    with releasing_shuffles(documents.sparkSession):
        matches = _repeated_spans(texts, max(1, search.min_bytes // 4), search)
        spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
        spans_by_document = materialize(matches.groupBy("key").agg(spans))
    return map_batches(
        join_document_results(texts, spans_by_document, "left").select(
            "key.doc_id", "text", "spans"
        ),
        _remove_spans_batch,
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )


def _repeated_spans(
    texts: DataFrame, gram: int, search: SubstringDedupConfig
) -> DataFrame:
    """Return (``key``, ``start``, ``end``) spans that cover exactly the duplicate windows."""
    occurrences = _find_candidate_passages(texts, gram, search.min_bytes)
    is_duplicate = (F.count("*") > 1).alias("is_copied")
    passages = materialize(
        occurrences.groupBy("anchor", "digest", "text").agg(is_duplicate)
    )
    start = F.lit(0).alias("start")
    end = F.length("text").alias("end")
    matches = passages.filter("is_copied").select("digest", start, end)

    anchors = _find_unresolved_anchors(passages)
    is_skewed = (F.col("bytes") > search.shard_bytes) & F.lit(gram < search.min_bytes)
    regular_passages = join_document_results(
        passages, anchors.filter(~is_skewed), "left_semi", "anchor"
    )
    matches = matches.union(_find_duplicate_spans(regular_passages, search))
    if not anchors.filter(is_skewed).isEmpty():
        skewed_passages = passages.join(
            anchors.filter(is_skewed), "anchor", "left_semi"
        )
        corpus = materialize(
            skewed_passages.select(F.col("digest").alias("key"), "text")
        )
        matches = matches.union(
            _repeated_spans(corpus, (gram + 3 * search.min_bytes + 3) // 4, search)
        )
    absolute_bounds = (
        (F.col("origin") + F.col(bound)).alias(bound) for bound in ("start", "end")
    )
    return occurrences.join(materialize(matches), "digest").select(
        "key", *absolute_bounds
    )


def _find_candidate_passages(texts: DataFrame, gram: int, window: int) -> DataFrame:
    """Return passage occurrences whose anchor appears in another passage or twice in their own."""
    key_ddl = f"key {texts.schema['key'].dataType.simpleString()}"
    schema = f"{key_ddl}, origin int, length int, anchor long, weight int"
    anchored = materialize(
        map_batches(texts, partial(_compute_anchors, gram, window), schema)
    )
    repeated_anchors = (
        anchored.groupBy("anchor")
        .agg(F.sum("weight").alias("weight"))
        .filter("weight > 1")
    )
    candidates = materialize(
        anchored.join(repeated_anchors, "anchor", "left_semi")
        .groupBy("key")
        .agg(
            F.sort_array(F.collect_set(F.struct("origin", "length", "anchor"))).alias(
                "places"
            )
        )
    )
    schema = f"{key_ddl}, origin long, anchor long, digest binary, text binary"
    return materialize(
        map_partitions(
            join_document_results(texts, candidates, "inner"), _extract_passages, schema
        )
    )


def _find_unresolved_anchors(passages: DataFrame) -> DataFrame:
    """Return anchors that have a unique passage, with the total ``bytes`` of all their passages."""
    aggregates = F.sum(F.length("text")).alias("bytes"), F.bool_and("is_copied").alias(
        "all_copied"
    )
    anchors = passages.groupBy("anchor").agg(*aggregates)
    return materialize(anchors.filter(~F.col("all_copied")).drop("all_copied"))


def _find_duplicate_spans(
    passages: DataFrame, search: SubstringDedupConfig
) -> DataFrame:
    spark = passages.sparkSession
    folder = HadoopPath(spark, scratch_location(spark, "suffixes")).uri()
    # Hash the anchor to force a shuffle, which Spark would skip after a join on the same key. It
    # could then split a skewed partition of that join, sending equal windows to different tasks.
    partitioned = passages.drop("is_copied").repartition(
        get_shuffle_partitions(spark), F.hash("anchor")
    )
    return map_partitions(
        partitioned.sortWithinPartitions("anchor"),
        partial(_search_partition, folder, search),
        "digest binary, start long, end long",
    )


def _compute_anchors(gram: int, window: int, batch: pa.RecordBatch) -> ColumnBatch:
    runs = winnow(*get_bytes_and_offsets(batch["text"]), gram, window)
    return {
        "key": batch["key"].take(runs.text),
        "origin": runs.start,
        "length": runs.length,
        "anchor": runs.fingerprint,
        "weight": 1 + runs.may_recur,
    }


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[ColumnBatch]:
    for batch in batches:
        texts = batch["text"].to_pylist()
        locations = batch["places"].flatten()
        row_indices = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["places"])
        )
        for chunk_start in range(0, len(locations), _PASSAGES_PER_BATCH):
            chunk = slice(chunk_start, chunk_start + _PASSAGES_PER_BATCH)
            origins, lengths, anchors = (
                field.to_numpy() for field in locations[chunk].flatten()
            )
            spans = zip(
                row_indices[chunk].tolist(),
                origins.tolist(),
                (origins + lengths).tolist(),
            )
            passages = [texts[row][start:end] for row, start, end in spans]
            yield {
                "key": batch["key"].take(row_indices[chunk]),
                "origin": origins,
                "anchor": anchors,
                "digest": [
                    blake2b(p, digest_size=_DIGEST_BYTES).digest() for p in passages
                ],
                "text": passages,
            }


def _search_partition(
    folder: str, search: SubstringDedupConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for _, shard_batches in groupby(
        _split_into_shards(batches, search.shard_bytes), itemgetter(0)
    ):
        with workspace_in(folder, search.memory_items) as workspace:
            yield from _search_shard(
                map(itemgetter(1), shard_batches), search.min_bytes, workspace
            )


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split passages into shards, keeping each anchor group in the shard where it starts."""
    bytes_before, last_anchor, last_shard = 0, None, 0
    for batch in batches:
        anchors, (_, offsets) = batch["anchor"].to_numpy(), get_bytes_and_offsets(
            batch["text"]
        )
        group_offsets = run_offsets(anchors)
        shards = (bytes_before + offsets[group_offsets[:-1]]) // shard_bytes
        if anchors[0] == last_anchor:
            shards[0] = last_shard
        shard_offsets = run_offsets(shards)
        for start, end in zip(shard_offsets[:-1], shard_offsets[1:], strict=True):
            yield shards[start], batch[group_offsets[start] : group_offsets[end]]
        bytes_before = bytes_before + offsets[-1]
        last_anchor = anchors[-1]
        last_shard = shards[-1]


def _search_shard(
    batches: Iterable[pa.RecordBatch], window: int, workspace: Workspace
) -> Iterator[ColumnBatch]:
    """Yield spans of duplicate windows, found as common prefixes of suffix array neighbours."""
    text, passages = _concat_passages(batches, workspace)
    suffix_array, lcp = sort_suffixes(text, _ALPHABET, window, workspace)
    is_duplicate = workspace.zeros(len(text), bool)
    for page in workspace.pages(len(text)):
        is_duplicate[suffix_array[page]] = (
            np.maximum(lcp[:-1][page], lcp[1:][page]) == window
        )

    for chunk_start in range(0, len(passages) - 1, _PASSAGES_PER_BATCH):
        chunk = passages[chunk_start : chunk_start + _PASSAGES_PER_BATCH + 1]
        starts = chunk["start"] - chunk["start"][0]
        duplicate_mask = is_duplicate[chunk["start"][0] : chunk["start"][-1]]
        for distance in range(1, window + 1):
            duplicate_mask[starts[1:] - distance] = (
                False  # These windows include the separator.
            )
        begins, ends = (
            np.flatnonzero(np.diff(duplicate_mask, prepend=False)).reshape(-1, 2).T
        )
        passage_indices = np.searchsorted(starts, begins, "right") - 1
        yield {
            "digest": chunk["digest"][passage_indices].tolist(),
            "start": begins - starts[passage_indices],
            "end": ends - starts[passage_indices] + window - 1,
        }


def _concat_passages(
    batches: Iterable[pa.RecordBatch], workspace: Workspace
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's text and passage records, plus a sentinel whose ``start`` marks the end."""
    text = np.zeros(0, np.uint16)
    passages = np.zeros(0, _PASSAGE_DTYPE)
    length = count = 0
    for batch in batches:
        data, offsets = get_bytes_and_offsets(batch["text"])
        symbols = np.insert(
            data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR
        )
        text = workspace.grown(text, length + len(symbols) + 1)
        text[length : length + len(symbols)] = symbols
        passages = workspace.grown(passages, count + len(offsets))
        records = passages[count : count + len(offsets)]
        records["start"] = length + offsets + np.arange(len(offsets))
        records["digest"][:-1] = get_bytes_and_offsets(batch["digest"])[0].view(
            _PASSAGE_DTYPE["digest"]
        )
        length = length + len(symbols)
        count = count + len(batch)
    return text[: length + 1], passages[: count + 1]


def _remove_spans_batch(batch: pa.RecordBatch) -> ColumnBatch:
    texts = batch["text"].to_pylist()
    merged = [_merge_spans(spans or ()) for spans in batch["spans"].to_pylist()]
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": list(map(len, texts)),
        "spans": merged,
        "kept": list(map(_remove_spans, texts, merged)),
    }


def _merge_spans(sorted_spans: Iterable[dict[str, int]]) -> list[dict[str, int]]:
    spans: list[dict[str, int]] = []
    for span in sorted_spans:
        if spans and span["start"] <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], span["end"])
        else:
            spans.append(span)
    return spans


def _remove_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    starts = [0, *(span["end"] for span in spans)]
    ends = [*(span["start"] for span in spans), len(text)]
    return b"".join(text[start:end] for start, end in zip(starts, ends, strict=True))
