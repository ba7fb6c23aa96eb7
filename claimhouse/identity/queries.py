"""Entry points for identity resolution over a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimhouse.identity import links, names
from claimhouse.sources.delivery import Delivery


def patient_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster patient accounts across hospitals by shared patient tokens."""
    return links.cluster_patients(Delivery.from_folder(spark, source_dir).claims)


def payer_families(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster payer ids linked by shared names or name changes, with each family's total paid."""
    return links.payer_families(Delivery.from_folder(spark, source_dir).remittances)


def payer_name_resolution(
    spark: SparkSession, source_dir: str, min_length: int = names.MIN_MATCH_LENGTH
) -> DataFrame:
    """Map each raw payer name to its insurer, handling typos, truncation and annotations."""
    remittances = Delivery.from_folder(spark, source_dir).remittances
    return names.resolve_payer_names(remittances, min_length)


def top_insurers_by_paid(
    spark: SparkSession, source_dir: str, limit: int = 10
) -> DataFrame:
    """Return the top insurers by total paid, aggregated across all name variants."""
    return names.rank_insurers(payer_name_resolution(spark, source_dir), limit)
