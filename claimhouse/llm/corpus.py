"""Helpers for reading and keying documents, and joining per-document results back to them.

Ids may be duplicated or null. A document's key combines its id with a hash of its text, so rows
that share an id are evaluated separately and only exact duplicates share results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimhouse.sources.delivery import table_location

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(table_location(source_dir, name))


def document_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit("")).alias("text")


def decodable_text() -> Column:
    """Return ``text_or_empty`` with malformed UTF-8 replaced, for character-level processing."""
    return F.make_valid_utf8(text_or_empty()).alias("text")


def document_key() -> Column:
    """Build a document's join key from its id and text hash. Keys with a null id still match."""
    # Stored keys have nullable fields. Cast up front to avoid an implicit cast and extra shuffle.
    return (
        F.struct(document_id(), F.xxhash64(text_or_empty())).cast(KEY_TYPE).alias("key")
    )


def with_document_key(documents: DataFrame) -> DataFrame:
    """Add a ``key`` and nest each row in a ``document`` struct to avoid column name collisions."""
    return documents.select(document_key(), F.struct("*").alias("document"))


def join_document_results(
    documents: DataFrame, results: DataFrame, how: str, key: str = "key"
) -> DataFrame:
    """Join documents to a much narrower results table with at most one row per key.

    Results grow with the corpus, so they are never broadcast. A shuffle hash join with the results
    as the build side avoids sorting the texts.
    """
    return documents.join(results.hint("shuffle_hash"), key, how)


def replace_document_text(keyed_df: DataFrame, new_text: Column) -> DataFrame:
    """Unnest ``with_document_key`` rows, replacing ``text`` where ``new_text`` is not null.

    The ``n_chars`` column, if present, is updated to match.
    """
    updated = F.col("document").withField("text", F.col("new_text"))
    document_schema = keyed_df.schema["document"].dataType
    if "n_chars" in document_schema.names:
        length = F.length("new_text").cast(document_schema["n_chars"].dataType)
        updated = updated.withField("n_chars", length)
    document = F.when(F.col("new_text").isNull(), F.col("document")).otherwise(updated)
    return (
        keyed_df.withColumn("new_text", new_text)
        .select(document.alias("row"))
        .select("row.*")
    )
