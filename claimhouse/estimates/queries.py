"""Entry points for approximate queries over a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimhouse.estimates import distinct, distributions
from claimhouse.sources.delivery import Delivery
from claimhouse.sources.namespace import Namespace
from claimhouse.sources.schemas import CHARGE_LINES, CLAIMS, REMITTANCES


def approx_distinct_patients(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Estimate distinct patients per region and year, persisting the sketches at ``location``."""
    sources = Delivery.from_folder(spark, source_dir)
    sketches = distinct.patient_sketches(sources.claims, sources.facilities)
    stored_sketches = Namespace.at(spark, location).replace(
        "patient_sketches", sketches
    )
    return distinct.estimate_patients_with_subtotals(stored_sketches)


def approx_claim_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate how many claims in a delivery's charge lines and remittances have a claim header."""
    sources = Delivery.from_folder(spark, source_dir)
    table_names = (CLAIMS, CHARGE_LINES, REMITTANCES)
    return distinct.estimate_claim_coverage(
        {name: sources.table(name) for name in table_names}
    )


def approx_payment_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 payment amounts for each payer."""
    return distributions.estimate_payment_quantiles(
        Delivery.from_folder(spark, source_dir).remittances
    )


def approx_frequent_physicians(
    spark: SparkSession,
    source_dir: str,
    share: float = distributions.FREQUENT_ITEM_THRESHOLD,
) -> DataFrame:
    """Return attending physician NPIs found on at least ``share`` of the headers that have one."""
    return distributions.frequent_physicians(
        Delivery.from_folder(spark, source_dir).claims, share
    )
