"""Model entry points over a directory of source tables. Each trains and predicts in one call."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from claimhouse.learning import admissions, anomalies, forecast, payments, segments
from claimhouse.learning.features import TRAINING_CUTOFF
from claimhouse.model.ledger import build_ledger_from_sources
from claimhouse.sources.delivery import Delivery


def predict_paid_amount(
    spark: SparkSession, source_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the paid amount for each newly billed claim, with the actual amount if known."""
    sources = Delivery.from_folder(spark, source_dir)
    ledger = build_ledger_from_sources(
        sources, payments.HEADER_INPUTS, payments=True, facility=True
    )
    return payments.predict_paid_amount(ledger, cutoff)


def predict_nonpayment(
    spark: SparkSession, source_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the denial risk for each newly billed claim, with the actual outcome if known."""
    sources = Delivery.from_folder(spark, source_dir)
    ledger = build_ledger_from_sources(
        sources, payments.HEADER_INPUTS, payments=True, facility=True
    )
    return payments.predict_nonpayment(ledger, cutoff)


def impute_admission_type(
    spark: SparkSession, source_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Impute missing admission types, and predict the type of later claims for validation."""
    return admissions.impute_admission_type(
        Delivery.from_folder(spark, source_dir).claims, cutoff
    )


def facility_segments(spark: SparkSession, source_dir: str, seed: int = 0) -> DataFrame:
    """Cluster hospitals into five segments by claim volume, mean charge and paid ratio."""
    ledger = build_ledger_from_sources(
        Delivery.from_folder(spark, source_dir), payments=True
    )
    return segments.segment_facilities(ledger, seed=seed)


def forecast_daily_claims(
    spark: SparkSession,
    source_dir: str,
    start: date = forecast.TRAINING_START,
    end: date = forecast.TRAINING_END,
    horizon: int = forecast.HORIZON_DAYS,
) -> DataFrame:
    """Forecast daily claim counts per region for the next quarter, alongside the actual counts."""
    sources = Delivery.from_folder(spark, source_dir)
    ledger = build_ledger_from_sources(sources, ["providerid"], facility=True)
    return forecast.forecast_daily_claims(ledger, start, end, horizon)


def claim_anomaly_scores(
    spark: SparkSession, source_dir: str, min_peers: int = anomalies.MIN_PEERS
) -> DataFrame:
    """Rank all claims for review by anomaly score, with a reason for each."""
    sources = Delivery.from_folder(spark, source_dir)
    ledger = build_ledger_from_sources(
        sources, anomalies.HEADER_INPUTS, units=True, payments=True, facility=True
    )
    return anomalies.score_anomalies(ledger, min_peers)
