"""Reports that run directly on a directory of source tables, without a stored warehouse.

Each report builds only the parts of the fact table that it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimhouse.model.dimensions import (
    build_dimension,
    dim_facility,
    dim_patient,
    dim_payer,
)
from claimhouse.model.fact import build_weighted_facts
from claimhouse.reports import dashboard, scatter
from claimhouse.reports.coverage import REPORTED_DIMENSIONS, dimension_coverage
from claimhouse.sources.delivery import Delivery


def report_charges_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return total charges per known region, in descending order."""
    sources = Delivery.from_folder(spark, source_dir)
    fact = build_weighted_facts(sources)
    return dashboard.charges_by_region(fact, dim_facility(sources.facilities))


def report_claims_by_admission_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return claim counts per admission type, in descending order."""
    sources = Delivery.from_folder(spark, source_dir)
    fact = build_weighted_facts(sources)
    return dashboard.claims_by_admission_type(fact, dim_patient(sources.claims))


def report_units_by_quarter(
    spark: SparkSession, source_dir: str, year: int = dashboard.DEFAULT_YEAR
) -> DataFrame:
    """Return total billed units per quarter for the given year."""
    fact = build_weighted_facts(
        Delivery.from_folder(spark, source_dir), units=True, billed_year=year
    )
    return dashboard.units_by_quarter(fact, year)


def report_top_payers_by_claims(
    spark: SparkSession, source_dir: str, limit: int = dashboard.TOP_PAYERS_BY_CLAIMS
) -> DataFrame:
    """Return the top payers by claim count."""
    sources = Delivery.from_folder(spark, source_dir)
    fact = build_weighted_facts(sources, payments=True)
    return dashboard.top_payers_by_claims(fact, dim_payer(sources.remittances), limit)


def report_top_payers_by_paid(
    spark: SparkSession, source_dir: str, limit: int = dashboard.TOP_PAYERS_BY_PAID
) -> DataFrame:
    """Return the top payers by total paid amount."""
    sources = Delivery.from_folder(spark, source_dir)
    fact = build_weighted_facts(sources, payments=True)
    return dashboard.top_payers_by_paid(fact, dim_payer(sources.remittances), limit)


def report_paid_vs_charges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all points of the paid vs. billed scatter plot."""
    fact = build_weighted_facts(Delivery.from_folder(spark, source_dir), payments=True)
    return dashboard.paid_vs_charges(fact)


def paid_vs_charges_density(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate all paid vs. billed points into a density grid for a heat map."""
    fact = build_weighted_facts(Delivery.from_folder(spark, source_dir), payments=True)
    return scatter.compute_density_grid(fact)


def paid_vs_charges_sample(
    spark: SparkSession, source_dir: str, size: int = scatter.SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Return a reproducible uniform sample of the paid vs. billed points."""
    fact = build_weighted_facts(Delivery.from_folder(spark, source_dir), payments=True)
    return scatter.sample(fact, size, seed)


def dashboard_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile report totals: show facts and charges each dimension join drops or duplicates."""
    sources = Delivery.from_folder(spark, source_dir)
    fact = build_weighted_facts(sources, dates=True, payments=True)
    tables = (f"dim_{name}" for name in REPORTED_DIMENSIONS)
    return dimension_coverage(
        fact, {table: build_dimension(table, sources) for table in tables}
    )
