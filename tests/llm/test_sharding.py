import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from claimhouse.llm import queries
from claimhouse.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import EDGE_CASE_ROWS, documents
from tests.support import assert_same_rows, rows_of


def places(sizes, num_shards):
    """Yield the expected (shard, slot) for each row, using a running total of row sizes."""
    offset, row_counts = 0, Counter()
    for size in sizes:
        shard = (2 * offset + size) * num_shards // (2 * sum(sizes))
        yield shard, row_counts[shard]
        offset, row_counts[shard] = offset + size, row_counts[shard] + 1


def test_sample_table_shards_are_contiguous_and_balanced(spark, small_dir, sample):
    texts = [text.encode() for text in sample["text"]]
    sizes = [len(text) + 1 for text in texts]
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", *assignment, None)
        for doc_id, text, assignment in zip(sample["doc_id"], texts, places(sizes, 8))
    ]
    result_df = queries.balanced_shards(spark, small_dir)
    assert_same_rows(result_df, expected)
    shard_sizes = dict(result_df.groupBy("shard").sum("size").collect())
    assert all(
        abs(shard_sizes[shard] - sum(sizes) / 8) <= max(sizes) for shard in range(8)
    )


def test_distributes_duplicate_rows_evenly(spark):
    sharded_df = assign_shards(documents(spark, [(1, "same")] * 12), 4)
    assert_same_rows(
        sharded_df.select("shard", "slot"), [divmod(n, 3) for n in range(12)]
    )


def test_edge_case_rows_preserve_columns_and_round_trip_through_parquet(
    spark, odd_documents, tmp_path
):
    sharded_df = assign_shards(odd_documents.withColumn("slot", F.lit("old")), 5)
    assert_same_rows(sharded_df.drop("shard", "slot"), rows_of(odd_documents))
    sorted_rows = sorted(
        (i is not None, i, len((text or "").encode()) + 1) for i, text in EDGE_CASE_ROWS
    )
    expected = [
        (row[1], *assignment)
        for row, assignment in zip(sorted_rows, places([r[2] for r in sorted_rows], 5))
    ]
    write_shards(sharded_df, str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(stored_df.select("doc_id", "shard", "slot"), expected)


def test_handles_empty_input_and_rejects_zero_shards(no_documents):
    assert assign_shards(no_documents, 8).collect() == []
    with pytest.raises(ValueError, match="at least one shard"):
        assign_shards(no_documents, 0)
