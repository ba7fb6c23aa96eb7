"""Entry points that build individual tables from a directory of source tables.

Functions that write a table take the ``location`` of a namespace and overwrite any existing table
of the same name. They default to scratch space and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimhouse.model import details, dimensions, fact, ledger
from claimhouse.quality.keys import warn_of_duplicate_keys
from claimhouse.sources.delivery import Delivery
from claimhouse.sources.namespace import Namespace
from claimhouse.sources.schemas import CLAIMS, SOURCE_COLUMNS


def dim_date(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Write the date dimension: billed dates with their calendar attributes."""
    df = dimensions.dim_date(Delivery.from_folder(spark, source_dir).claims)
    return Namespace.at(spark, location).replace(dimensions.DIM_DATE, df)


def dim_provider(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Write the provider dimension from each provider's latest claim; warn on duplicate keys."""
    df = dimensions.dim_provider(Delivery.from_folder(spark, source_dir).claims)
    stored = Namespace.at(spark, location).replace(dimensions.DIM_PROVIDER, df)
    warn_of_duplicate_keys(dimensions.DIM_PROVIDER, stored)
    return stored


def dim_facility(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Write the facility dimension: distinct facility records with defaults applied."""
    df = dimensions.dim_facility(Delivery.from_folder(spark, source_dir).facilities)
    return Namespace.at(spark, location).replace(dimensions.DIM_FACILITY, df)


def dim_patient(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Write the patient dimension: distinct combinations of patient keys and admission codes."""
    df = dimensions.dim_patient(Delivery.from_folder(spark, source_dir).claims)
    return Namespace.at(spark, location).replace(dimensions.DIM_PATIENT, df)


def dim_payer(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Write the payer dimension from each payer's latest remittance; warn on duplicate keys."""
    df = dimensions.dim_payer(Delivery.from_folder(spark, source_dir).remittances)
    stored = Namespace.at(spark, location).replace(dimensions.DIM_PAYER, df)
    warn_of_duplicate_keys(dimensions.DIM_PAYER, stored)
    return stored


def fact_claims(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Write the claims fact table: headers with claim totals, dimension keys and gap-free ids."""
    sources = Delivery.from_folder(spark, source_dir)
    base_facts, _ = fact.assign_fact_ids(fact.build_weighted_facts(sources, dates=True))
    units = details.claim_units(sources.charge_lines)
    df = fact.finalize_facts(
        base_facts, units, details.aggregate_claim_payments(sources.remittances)
    )
    return Namespace.at(spark, location).replace(fact.FACT_TABLE, df)


def claim_units(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the total billed units per claim, parsed from its charge lines."""
    return details.claim_units(Delivery.from_folder(spark, source_dir).charge_lines)


def claim_remittance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each claim's paid and adjustment totals, and the payer on its latest remittance."""
    payments = details.aggregate_claim_payments(
        Delivery.from_folder(spark, source_dir).remittances
    )
    return payments.select(*details.CLAIM_REMITTANCE_COLUMNS)


def current_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest header for each claim, with all source columns and a version count."""
    latest = ledger.current_claims(Delivery.from_folder(spark, source_dir).claims)
    return latest.select(*SOURCE_COLUMNS[CLAIMS], "versions")


def claim_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per claim with its amounts, units, payer and facility attributes."""
    sources = Delivery.from_folder(spark, source_dir)
    df = ledger.build_ledger_from_sources(
        sources, units=True, payments=True, facility=True
    )
    return df.select(*ledger.LEDGER_COLUMNS, *ledger.FACILITY_ATTRIBUTES)
