"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output documents, and the source table directory.
Its result is materialized as Parquet in the shared checkpoint directory before the next stage starts,
so losing an executor requires recomputing at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimhouse.llm import decontamination, pii, quality, simhash
from claimhouse.llm.corpus import read_table
from claimhouse.llm.queries import build_packing_plan
from claimhouse.runtime.scratch import materialize


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including all with null or empty text."""
    return quality.drop_low_quality(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest ID in each cluster."""
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashConfig(shingle_words=3, radius=2)
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word n-gram with an item in the ``benchmark`` table."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and rows without PII are unchanged."""
    return pii.redact(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and assign each chunk a position in a training sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("quality rules", keep_prose),
    ("near duplicates", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Empty input produces an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
