"""Streaming jobs for staging, dimensions and claim totals that reuse the batch load's logic."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimhouse.model import details, dimensions
from claimhouse.operators.combine import null_safe_join_condition
from claimhouse.plans.staging import STAGING_TABLES
from claimhouse.sources.namespace import Namespace
from claimhouse.sources.schemas import CHARGE_LINES
from claimhouse.streaming.sinks import (
    StreamJob,
    build_append_job,
    build_merge_job,
    build_upsert_job,
)

_LATEST_BATCH_TIME = "latest_batch_time_of_dim_patient"


def stage_charge_lines(charge_lines: DataFrame, target: Namespace) -> StreamJob:
    """Append incoming charge lines to their staging table unchanged."""
    return build_append_job(charge_lines, target, STAGING_TABLES[CHARGE_LINES])


def claim_remittance(remittances: DataFrame, target: Namespace) -> StreamJob:
    """Maintain each claim's paid and adjusted totals and its latest payer."""
    totals = details.aggregate_claim_payments(remittances).select(
        *details.CLAIM_REMITTANCE_COLUMNS
    )
    return build_upsert_job(totals, target, "claim_remittance", ["claimid"])


def dim_provider(claims: DataFrame, target: Namespace) -> StreamJob:
    """Upsert each provider's attributes from its latest claim by event time."""
    providers = dimensions.dim_provider(claims)
    return build_upsert_job(
        providers, target, dimensions.DIM_PROVIDER, ["dim_provider_id"]
    )


def dim_patient(claims: DataFrame, target: Namespace) -> StreamJob:
    """Append each combination of patient keys and admission codes when it is first seen.

    A streaming ``dropDuplicates`` shuffles all duplicates of a row to one task, whereas an aggregate
    combines them map-side. A combination is new if it was first and last seen in the same batch.
    Batches are identified by timestamp. If the clock fails to advance, the batch is anti-joined
    against the stored table instead, so correctness never depends on the clock.
    """
    table = dimensions.DIM_PATIENT
    attributes = dimensions.select_patient_attributes(claims)
    first_seen = (
        attributes.withColumn("time", _batch_time())
        .groupBy(*attributes.columns)
        .agg(F.min("time").alias("first_time"), F.max("time").alias("last_time"))
        .filter(F.col("first_time") == F.col("last_time"))
    )

    def append_new_rows(batch_df: DataFrame) -> None:
        try:
            (batch_time,) = batch_df.persist().agg(F.max("first_time")).first()
            if batch_time is None:
                return
            new_df, latest_time = batch_df.select(*attributes.columns), target.note(
                _LATEST_BATCH_TIME
            )
            if latest_time is None or batch_time > latest_time:
                target.set_note(_LATEST_BATCH_TIME, batch_time)
            else:
                existing = target.read(table)
                new_df = new_df.join(
                    existing,
                    null_safe_join_condition(new_df, existing, new_df.columns),
                    "left_anti",
                )
            target.append(table, new_df)
        finally:
            batch_df.unpersist()

    job = build_merge_job(first_seen, target, table, append_new_rows)
    if table not in target:
        target.replace(
            table, target.spark.createDataFrame([], attributes.schema).limit(0)
        )
    return job


def _batch_time() -> Column:
    return F.unix_micros(F.current_timestamp())
