"""Built-in analytics queries over a directory of source tables. Claims are never double-counted."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimhouse.analytics import (
    claims,
    facilities,
    patients,
    payers,
    revenue,
    utilization,
)
from claimhouse.model.dimensions import dim_payer
from claimhouse.model.ledger import build_ledger_from_sources
from claimhouse.sources.delivery import Delivery


def billed_paid_adjusted_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Break down each month's billed amount into paid, adjusted and outstanding amounts."""
    sources = Delivery.from_folder(spark, source_dir)
    return revenue.compute_monthly_amounts(
        build_ledger_from_sources(sources, payments=True)
    )


def claims_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a cube of claims, units and amounts by year, region and payer for pivot tables."""
    sources = Delivery.from_folder(spark, source_dir)
    return revenue.cube(
        build_ledger_from_sources(sources, units=True, payments=True, facility=True)
    )


def receivables_aging(
    spark: SparkSession, source_dir: str, report_date: date = revenue.REPORT_DATE
) -> DataFrame:
    """Return each hospital's outstanding receivables by aging bucket."""
    sources = Delivery.from_folder(spark, source_dir)
    return revenue.compute_receivables_aging(
        build_ledger_from_sources(sources, payments=True), report_date
    )


def receivables_rollforward(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll each hospital's receivables forward by month, from opening to closing balance."""
    sources = Delivery.from_folder(spark, source_dir)
    return revenue.receivables_rollforward(sources.claims, sources.remittances)


def payment_lag_triangle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return incremental and cumulative payments by billing month and lag in months."""
    sources = Delivery.from_folder(spark, source_dir)
    return revenue.payment_lag_triangle(sources.claims, sources.remittances)


def payer_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each payer's paid-to-billed ratio and its unpaid and underpaid claim counts."""
    sources = Delivery.from_folder(spark, source_dir)
    ledger = build_ledger_from_sources(sources, payments=True)
    return payers.build_scorecard(ledger, dim_payer(sources.remittances))


def payer_attribution_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measure how attributing each whole claim to its latest payer changes payer totals."""
    return payers.compute_attribution_gap(
        Delivery.from_folder(spark, source_dir).remittances
    )


def payer_days_to_pay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize days from billing to first payment for each payer."""
    sources = Delivery.from_folder(spark, source_dir)
    return payers.compute_days_to_pay(sources.claims, sources.remittances)


def payer_refusal_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize denied claims and subsequent recoveries for each payer."""
    return payers.compute_denial_recovery(
        Delivery.from_folder(spark, source_dir).remittances
    )


def payer_mix_by_region(
    spark: SparkSession, source_dir: str, limit: int = payers.TOP_PAYERS
) -> DataFrame:
    """Return each region's top payers by claim count."""
    sources = Delivery.from_folder(spark, source_dir)
    ledger = build_ledger_from_sources(
        sources, ["providerid"], payments=True, facility=True
    )
    return payers.compute_mix_by_region(ledger, limit)


def payer_handoffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count claim handoffs between payers, with the amount paid by the receiving payer."""
    return payers.handoffs(Delivery.from_folder(spark, source_dir).remittances)


def quarterly_units_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each region's billed units quarter over quarter and year over year."""
    sources = Delivery.from_folder(spark, source_dir)
    ledger = build_ledger_from_sources(
        sources, ["providerid"], units=True, facility=True
    )
    return utilization.compute_quarterly_units_trend(ledger)


def daily_utilization(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return claim counts for every calendar day, with rolling 28-day claim and patient counts."""
    return utilization.build_daily_series(
        Delivery.from_folder(spark, source_dir).claims
    )


def admission_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return claim counts and billed amounts by admission type and source."""
    return utilization.admission_mix(Delivery.from_folder(spark, source_dir).claims)


def facility_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each hospital's mean charge with that of its peers of the same type and region."""
    sources = Delivery.from_folder(spark, source_dir)
    return facilities.benchmark(build_ledger_from_sources(sources, facility=True))


def top_claims_per_facility(
    spark: SparkSession, source_dir: str, limit: int = facilities.TOP_CLAIMS
) -> DataFrame:
    """Return each hospital's top claims by total charges, with their paid amounts."""
    sources = Delivery.from_folder(spark, source_dir)
    return facilities.get_top_claims(sources.claims, sources.remittances, limit)


def facility_flow_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score hospitals by PageRank in the patient flow graph."""
    return facilities.rank_facilities_by_flow(
        Delivery.from_folder(spark, source_dir).claims
    )


def patient_episodes(
    spark: SparkSession, source_dir: str, gap_days: int = patients.EPISODE_GAP_DAYS
) -> DataFrame:
    """Return each patient's episodes of care across hospitals, with their date range and cost."""
    return patients.build_episodes(
        Delivery.from_folder(spark, source_dir).claims, gap_days
    )


def patient_cost_deciles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each patient cost decile's share of total charges."""
    return patients.compute_cost_deciles(Delivery.from_folder(spark, source_dir).claims)


def remittance_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each claim's remittance history, ranked from latest to earliest."""
    return claims.remittance_history(
        Delivery.from_folder(spark, source_dir).remittances
    )


def claim_charge_structure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize the distribution of charges across each claim's lines."""
    return claims.summarize_charge_lines(
        Delivery.from_folder(spark, source_dir).charge_lines
    )


def charge_outliers(
    spark: SparkSession, source_dir: str, spreads: float = claims.OUTLIER_IQR_MULTIPLIER
) -> DataFrame:
    """Return claims whose charges exceed their hospital's Q3 + spreads * IQR."""
    return claims.find_charge_outliers(
        Delivery.from_folder(spark, source_dir).claims, spreads
    )


def comparable_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Match each claim with no remittances to a comparable paid claim to estimate its payment."""
    sources = Delivery.from_folder(spark, source_dir)
    return claims.find_closest_paid_claims(sources.claims, sources.remittances)
