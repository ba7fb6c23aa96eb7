"""Match streamed claims to the remittances that follow within a time window.

A stream-stream join without a watermark would keep every remittance in state forever, with all of a
claim's remittances in one task. Instead, both streams are aggregated to one stored row per claim and
day, and matches are recomputed from those rows for the claims in each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimhouse.functions.dates import to_calendar_date
from claimhouse.functions.defaults import or_zero
from claimhouse.functions.money import SUBTOTAL_TYPE, total
from claimhouse.model.details import with_remittance_time
from claimhouse.operators.combine import union_all
from claimhouse.sources.namespace import Namespace
from claimhouse.streaming.sinks import StreamJob, build_merge_job

MATCH_WINDOW_DAYS = 90

_MATCHES_TABLE = "claim_payment_match"
_CLAIM_DAYS_TABLE = "state_claim_days"


def claim_payment_match(
    claims: DataFrame,
    remittances: DataFrame,
    target: Namespace,
    within_days: int = MATCH_WINDOW_DAYS,
) -> StreamJob:
    """Maintain remittance totals per claim and billed date, up to ``within_days`` after billing."""
    bill_events = claims.select(
        "claimid",
        to_calendar_date("billeddate").alias("day"),
        F.lit(True).alias("billed"),
    )
    remittance_events = with_remittance_time(remittances).select(
        "claimid",
        to_calendar_date("modified_at").alias("day"),
        F.lit(1).alias("remittances"),
        F.col("paidamount").alias("paid"),
    )

    def merge_batch(events: DataFrame) -> None:
        if _CLAIM_DAYS_TABLE in target:
            affected_ids = events.select("claimid").distinct()
            events = events.unionByName(
                target.read(_CLAIM_DAYS_TABLE, only=affected_ids)
            )
        claim_days = target.upsert(
            _CLAIM_DAYS_TABLE, _aggregate_by_claim_day(events), ["claimid", "day"]
        )
        target.upsert(
            _MATCHES_TABLE,
            _match_bills_to_remittances(claim_days, within_days),
            ["claimid", "billed_date"],
        )

    return build_merge_job(
        union_all([bill_events, remittance_events]), target, _MATCHES_TABLE, merge_batch
    )


def _aggregate_by_claim_day(events: DataFrame) -> DataFrame:
    return (
        events.dropna(subset=["claimid", "day"])
        .groupBy("claimid", "day")
        .agg(
            F.bool_or("billed").alias("billed"),
            or_zero(F.sum("remittances")).alias("remittances"),
            total("paid", SUBTOTAL_TYPE).alias("paid"),
        )
    )


def _match_bills_to_remittances(claim_days: DataFrame, within_days: int) -> DataFrame:
    # With one row per day, the window size is bounded no matter how many remittances a claim has.
    match_window = (
        Window.partitionBy("claimid")
        .orderBy(F.unix_date("day"))
        .rangeBetween(0, within_days)
    )
    first_remittance_date = F.min(F.when(F.col("remittances") > 0, F.col("day"))).over(
        match_window
    )
    matched = claim_days.select(
        "claimid",
        F.col("day").alias("billed_date"),
        F.sum("remittances").over(match_window).alias("remittances"),
        F.sum("paid").over(match_window).cast(SUBTOTAL_TYPE).alias("paid"),
        F.datediff(first_remittance_date, "day").alias("first_days"),
        "billed",
    )
    return matched.filter("billed").drop("billed")
