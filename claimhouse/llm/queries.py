"""Queries that run each operator with production settings, given a session and a table directory.

Results contain counts and digests instead of texts and ids, so that runs are easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimhouse.llm import (
    decontamination,
    language,
    packing,
    pii,
    quality,
    sharding,
    simhash,
    substrings,
    token_files,
)
from claimhouse.llm.corpus import read_table, text_or_empty
from claimhouse.runtime.scratch import scratch_location

END_ID = 2
SEQUENCE_TOKENS = 1024
PACKING_TOKENIZER = "byte_bpe_50k.json"
STORAGE_TOKENIZER = "word_bpe_49k.json"


def packed_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return build_packing_plan(read_table(spark, source_dir, "documents"))


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Chunk the documents and assign sequence positions, replacing token ids with a checksum."""
    chunks = packing.chunk_documents(
        documents, PACKING_TOKENIZER, END_ID, SEQUENCE_TOKENS
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_table(spark, source_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def predicted_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    documents = read_table(spark, source_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(
        2
    )
    model = language.fit_language_model(documents.filter(~held_out))
    return language.identify_languages(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        "score",
        "rejected",
    )


def repeats_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 200-byte substrings and hash the remaining text."""
    deduplicated = substrings.remove_duplicate_substrings(
        read_table(spark, source_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def stored_tokens(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back and summarize each document."""
    location = location or scratch_location(spark, "tokens")
    documents = read_table(spark, source_dir, "documents")
    token_files.write_token_files(documents, location, STORAGE_TOKENIZER, END_ID)
    stored = token_files.read_token_files(spark, location)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the validated spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    return pii.detect_pii(read_table(spark, source_dir, "documents")).select(
        "doc_id",
        *(
            _array_size(filter_spans(kind)).alias(f"n_{kind}")
            for kind in pii.PII_FORMATS
        ),
        F.sha2(serialize_spans(filter_spans(*pii.PII_FORMATS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def benchmark_overlaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark and summarize the matched items."""
    tables = (
        read_table(spark, source_dir, name) for name in ("documents", "benchmark")
    )
    overlap_word_count = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )
    return decontamination.find_overlaps(*tables).select(
        "doc_id",
        "n_words",
        overlap_word_count.alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (overlap_word_count > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's counts, whether it is too short or repetitive, and whether it passes."""
    assessed = quality.assess_quality(read_table(spark, source_dir, "documents"))
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < 50) | (100 * n_repeat_words > 50 * n_words)
    return assessed.select(
        "doc_id", "quality.counts.*", "quality.kept", "quality.failed"
    ).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        base_failed.alias("base_failed"),
        "kept",
        F.array_join("failed", ",").alias("failed_rules"),
    )


def balanced_shards(
    spark: SparkSession, source_dir: str, num_shards: int = 8
) -> DataFrame:
    """Assign documents, in id order, to shards of roughly equal byte size."""
    sizes = read_table(spark, source_dir, "documents").select(
        "doc_id",
        sharding.stored_size_bytes().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    assigned = sharding.assign_shards(
        sizes, num_shards, F.col("size"), ["doc_id", "text_crc32"]
    )
    return assigned.withColumn("grown_shard", F.lit(None).cast("int"))


def _array_size(items: Column | str) -> Column:
    return F.size(items).cast("long")
