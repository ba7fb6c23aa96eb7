"""Read and write a tokenized corpus as directly addressable code (DAC) files and a manifest.

Each task attempt writes uniquely named files. Spark commits the manifest last, and it lists only
files from successful attempts, so a lost executor leaves at most unreferenced orphan files.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimhouse.llm.arrays import to_binary_array, lengths_to_offsets
from claimhouse.llm.corpus import decodable_text, document_id, document_key
from claimhouse.llm.dac import CodeReader, write_codes
from claimhouse.llm.sharding import range_partition_and_sort, compute_prefix_sums
from claimhouse.llm.shared_files import open_file_system
from claimhouse.llm.tasks import ColumnBatch, map_partitions
from claimhouse.llm.tokenization import broadcast_tokenizer, encoder_for
from claimhouse.runtime.files import HadoopPath
from claimhouse.runtime.scratch import materialize
from claimhouse.runtime.session import get_shuffle_partitions

_MANIFEST_DIR = "manifest"
_WRITTEN_FILES_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, n_documents long, n_tokens long"
)
_DOCUMENTS_PER_READ = 256

_EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    documents: DataFrame,
    location: str,
    tokenizer: str,
    end_id: int,
    file_tokens: int = 2**22,
) -> DataFrame:
    """Write the token ids of all texts in ascending ``doc_id`` order and return the manifest.

    Each document ends with ``end_id``; a null or empty text produces only that token. Documents
    are never split, and a file is closed once it reaches ``file_tokens``. Null document ids sort
    first, ties are broken by a hash of the text, and duplicate rows are preserved. Other columns
    are ignored. Empty input produces an empty manifest. The location must not already contain a
    corpus.
    """
    spark = documents.sparkSession
    folder = HadoopPath(spark, location)
    if (folder / _MANIFEST_DIR).exists():
        raise FileExistsError(f"{location} holds a tokenized corpus already")
    texts = documents.select(document_key(), document_id(), decodable_text())
    write = partial(
        _write_partition,
        folder.uri(),
        broadcast_tokenizer(spark, tokenizer),
        end_id,
        file_tokens,
    )
    files = materialize(
        map_partitions(
            range_partition_and_sort(texts, "key"), write, _WRITTEN_FILES_SCHEMA
        )
    )
    files_with_offsets = compute_prefix_sums(files, ["file"], F.col("n_tokens")).rows
    manifest = files_with_offsets.select("row.*", F.col("size_before").alias("start"))
    manifest.write.parquet(str(folder / _MANIFEST_DIR))
    return read_manifest(spark, location)


def read_manifest(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per ``file`` with its document id range, counts and ``start`` token offset."""
    return spark.read.parquet(f"{location}/{_MANIFEST_DIR}")


def read_token_files(spark: SparkSession, location: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the corpus, ``n_tokens`` and ``ids``.

    Token ids are packed into one binary value as little-endian unsigned 32-bit integers.
    """
    files = read_manifest(spark, location).select("file", "start")
    return map_partitions(
        files.repartition(get_shuffle_partitions(spark), "file"),
        partial(_read_partition, HadoopPath(spark, location).uri()),
        "doc_id long, start long, n_tokens long, ids binary",
    )


@contextmanager
def open_token_file(uri: str) -> Iterator[CodeReader]:
    """Open a token file for random access without Spark, for example from a training loop."""
    file_system, path = open_file_system(uri)
    with file_system.open_input_file(path) as file:
        yield CodeReader(file)


def _write_partition(
    folder: str,
    tokenizer: Broadcast[str],
    end_id: int,
    file_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[ColumnBatch]:
    encoder = encoder_for(tokenizer.value)
    encoded = (
        (batch["doc_id"], *encoder.encode(batch["text"], end_id)) for batch in batches
    )
    file_system, path = open_file_system(folder)
    file_system.create_dir(path)
    for index, (doc_ids, token_ids, offsets) in enumerate(
        _rebatch_by_tokens(encoded, file_tokens)
    ):
        # File names sort in document order.
        name = f"tokens-{TaskContext.get().partitionId():08d}-{index:06d}-{uuid4().hex}.dac"
        with file_system.open_output_stream(f"{path}/{name}") as stream:
            write_codes(stream, token_ids, doc_ids, offsets)
        yield {
            "file": [name],
            "first_doc_id": doc_ids[:1],
            "last_doc_id": doc_ids[-1:],
            "n_documents": [len(doc_ids)],
            "n_tokens": [len(token_ids)],
        }


def _rebatch_by_tokens(
    batches: Iterable[_EncodedBatch], min_tokens: int
) -> Iterator[_EncodedBatch]:
    buffer: list[_EncodedBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(len(token_ids) for _, token_ids, _ in buffer) >= min_tokens:
            combined, buffer = _concat_batches(buffer), []
            yield combined
    if buffer:
        yield _concat_batches(buffer)


def _concat_batches(batches: list[_EncodedBatch]) -> _EncodedBatch:
    doc_ids, token_ids, offsets = zip(*batches, strict=True)
    lengths = np.concatenate([np.diff(batch_offsets) for batch_offsets in offsets])
    return (
        pa.concat_arrays(doc_ids),
        np.concatenate(token_ids),
        lengths_to_offsets(lengths),
    )


def _read_partition(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[ColumnBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with open_token_file(f"{folder}/{entry['file']}") as reader:
            doc_ids, all_offsets = reader.documents()
            for chunk_start in range(0, len(doc_ids), _DOCUMENTS_PER_READ):
                offsets = all_offsets[
                    chunk_start : chunk_start + _DOCUMENTS_PER_READ + 1
                ]
                yield {
                    "doc_id": doc_ids.slice(chunk_start, _DOCUMENTS_PER_READ),
                    "start": entry["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(
                        reader.ids(offsets[0], offsets[-1]), offsets - offsets[0]
                    ),
                }
