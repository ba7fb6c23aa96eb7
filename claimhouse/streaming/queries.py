"""Ready-to-run backfills: each replays stored source tables through one streaming job.

The job is stopped after its first micro-batch and restarted, which verifies recovery from the
checkpoint at ``location`` before the job is left running. If ``location`` is omitted, scratch
space is used.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from claimhouse.quality.control_totals import line_totals_by_claim
from claimhouse.sources.delivery import Delivery
from claimhouse.sources.namespace import Namespace
from claimhouse.sources.schemas import CHARGE_LINES, CLAIMS, REMITTANCES
from claimhouse.streaming import matching, monitors, regions, warehouse
from claimhouse.streaming.arrivals import replay_table_as_stream
from claimhouse.streaming.sinks import StreamJob


def stream_stage_charge_lines(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the charge lines into staging exactly once and return the staged totals per claim."""
    target = Namespace.at(spark, location)
    lines = replay_table_as_stream(source_dir, CHARGE_LINES, target)
    staged = _backfill(target, partial(warehouse.stage_charge_lines, lines))
    return line_totals_by_claim(staged)


def stream_claim_remittance(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the remittances into per-claim totals with each claim's latest payer."""
    target = Namespace.at(spark, location)
    remittances = replay_table_as_stream(source_dir, REMITTANCES, target)
    return _backfill(target, partial(warehouse.claim_remittance, remittances))


def stream_dim_provider(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the claim headers into the provider dimension, keeping the latest values (SCD Type 1)."""
    target = Namespace.at(spark, location)
    claims = replay_table_as_stream(source_dir, CLAIMS, target)
    return _backfill(target, partial(warehouse.dim_provider, claims))


def stream_dim_patient(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the claim headers into the patient dimension, appending only new rows."""
    target = Namespace.at(spark, location)
    claims = replay_table_as_stream(source_dir, CLAIMS, target)
    return _backfill(target, partial(warehouse.dim_patient, claims))


def stream_daily_payments(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the remittances into totals per payer and day."""
    target = Namespace.at(spark, location)
    remittances = replay_table_as_stream(source_dir, REMITTANCES, target)
    return _backfill(target, partial(monitors.daily_payments, remittances))


def stream_import_quality(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    late_after_days: int = monitors.LATE_AFTER_DAYS,
) -> DataFrame:
    """Stream the claim headers into daily counts of missing keys and late arrivals."""
    target = Namespace.at(spark, location)
    claims = replay_table_as_stream(source_dir, CLAIMS, target)
    build_job = partial(
        monitors.import_quality, claims, late_after_days=late_after_days
    )
    return _backfill(target, build_job)


def stream_claim_payment_match(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Stream claims and remittances, matching each bill to the remittances in its match window."""
    target = Namespace.at(spark, location)
    claims = replay_table_as_stream(source_dir, CLAIMS, target)
    remittances = replay_table_as_stream(source_dir, REMITTANCES, target)
    return _backfill(target, partial(matching.claim_payment_match, claims, remittances))


def stream_charges_by_region(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Stream the claim headers and their corrections into charges per region."""
    target = Namespace.at(spark, location)
    claims = replay_table_as_stream(source_dir, CLAIMS, target)
    facilities = Delivery.from_folder(spark, source_dir).facilities
    return _backfill(target, partial(regions.charges_by_region, claims, facilities))


def _backfill(
    target: Namespace, build_job: Callable[[Namespace], StreamJob]
) -> DataFrame:
    build_job(target).run_one_batch()
    resumed_job = build_job(Namespace(target.spark, target.location))
    resumed_job.drain()
    return resumed_job.target.compact(resumed_job.table)
