"""Ready-to-run data quality queries over a directory of source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimhouse.model.details import aggregate_claim_payments
from claimhouse.model.dimensions import (
    DIM_DATE,
    DIM_FACILITY,
    DIM_PATIENT,
    DIM_PAYER,
    DIM_PROVIDER,
    build_all_dimensions,
)
from claimhouse.model.fact import (
    FACT_TABLE,
    finalize_facts,
    assign_fact_ids,
    build_weighted_facts,
    build_weighted_headers,
)
from claimhouse.quality import (
    duplicates,
    plausibility,
    profile,
    reconciliation,
    restatement,
)
from claimhouse.quality.keys import find_duplicate_dimension_keys
from claimhouse.quality.unreadable import audit_unparseable_values
from claimhouse.quality.validation import validate_load
from claimhouse.sources.delivery import DELTA_SUFFIX, Delivery
from claimhouse.sources.namespace import Namespace
from claimhouse.sources.schemas import CLAIMS, SOURCE_COLUMNS


def load_validation(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Validate the warehouse at ``location``, or one computed from the sources if omitted."""
    sources = Delivery.from_folder(spark, source_dir)
    if location:
        stored_tables = map(
            Namespace(spark, location).read, (FACT_TABLE, DIM_PROVIDER, DIM_PAYER)
        )
        return validate_load(sources.claims, *stored_tables)
    dimensions = build_all_dimensions(sources)
    lookups = (dimensions[name] for name in (DIM_FACILITY, DIM_PATIENT, DIM_DATE))
    headers_with_ids = assign_fact_ids(
        build_weighted_headers(sources.claims, *lookups)
    ).rows
    # No check uses units, so skip reading the charge lines, the largest source table.
    empty_units = spark.range(0).select(
        F.col("id").alias("claimid"), F.col("id").alias("total_units")
    )
    fact = finalize_facts(
        headers_with_ids, empty_units, aggregate_claim_payments(sources.remittances)
    )
    return validate_load(
        sources.claims, fact, dimensions[DIM_PROVIDER], dimensions[DIM_PAYER]
    )


def check_duplicate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate keys in all five dimensions; each one fans out fact rows in a join."""
    return find_duplicate_dimension_keys(
        build_all_dimensions(Delivery.from_folder(spark, source_dir))
    )


def describe_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every source column: data type, null count and distinct count."""
    return profile.describe_tables(Delivery.from_folder(spark, source_dir).tables())


def preview_claims(spark: SparkSession, source_dir: str, limit: int = 10) -> DataFrame:
    """Return up to ``limit`` arbitrary claim headers, unsorted to keep the read cheap."""
    claims = Delivery.from_folder(spark, source_dir).claims
    return claims.select(*SOURCE_COLUMNS[CLAIMS]).limit(limit)


def inspect_payer_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile the raw payer ids in the remittances to help spot near-duplicates."""
    return profile.profile_payer_ids(
        Delivery.from_folder(spark, source_dir).remittances
    )


def unreadable_values(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Count unparseable numbers and timestamps, and write the affected rows to ``location``."""
    sources = Delivery.from_folder(spark, source_dir)
    return audit_unparseable_values(sources, Namespace.at(spark, location))


def orphan_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize charge lines and remittances that have no matching claim header."""
    sources = Delivery.from_folder(spark, source_dir)
    return reconciliation.orphan_details(
        sources.claims, sources.charge_lines, sources.remittances
    )


def fact_row_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the distinct claim count with the fact row count."""
    sources = Delivery.from_folder(spark, source_dir)
    return reconciliation.reconcile_fact_rows(
        sources.claims, build_weighted_facts(sources)
    )


def paid_amount_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile the paid totals of the remittances and the fact table, to the cent."""
    sources = Delivery.from_folder(spark, source_dir)
    return reconciliation.reconcile_paid_amounts(
        sources.remittances, build_weighted_facts(sources)
    )


def charge_line_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find claims whose charge lines do not sum to the billed amount."""
    sources = Delivery.from_folder(spark, source_dir)
    return reconciliation.find_charge_line_mismatches(
        sources.claims, sources.charge_lines
    )


def repeated_remittances(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate remittances and the amount by which they inflate the paid total."""
    return duplicates.repeated_remittances(
        Delivery.from_folder(spark, source_dir).remittances
    )


def duplicate_billing(
    spark: SparkSession, source_dir: str, within_days: int = duplicates.REBILLING_DAYS
) -> DataFrame:
    """Find claims that appear to duplicate a recent bill under a new claim id."""
    return duplicates.find_rebilled_claims(
        Delivery.from_folder(spark, source_dir).claims, within_days
    )


def restated_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find reported billing months restated by late or corrected rows in the next delivery."""
    delivery = Delivery.from_folder(spark, source_dir, DELTA_SUFFIX)
    return restatement.restated_months(
        Delivery.from_folder(spark, source_dir), delivery
    )


def implausible_dates(
    spark: SparkSession,
    source_dir: str,
    max_delay_days: int = plausibility.MAX_IMPORT_DELAY_DAYS,
) -> DataFrame:
    """Find claims with an implausible billing date, which puts them in the wrong period."""
    sources = Delivery.from_folder(spark, source_dir)
    return plausibility.implausible_dates(
        sources.claims, sources.remittances, max_delay_days
    )


def facility_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the attribute conflicts to resolve upstream so that each facility has one record."""
    return plausibility.facility_conflicts(
        Delivery.from_folder(spark, source_dir).facilities
    )


def stale_payer_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find payers whose dashboard name comes from a record without a valid timestamp."""
    return plausibility.stale_payer_names(
        Delivery.from_folder(spark, source_dir).remittances
    )
