"""Aggregate charge lines and remittances to one row per claim before joining to claim headers.

Both are plain aggregations, so skewed claims benefit from map-side partial aggregation. Both can
also be reapplied to their own output, which is how an incremental load is merged into stored
totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimhouse.functions.money import SUBTOTAL_TYPE
from claimhouse.functions.parsing import local_timestamp, whole_number
from claimhouse.functions.units import try_cast_units, widen_for_sum
from claimhouse.model.rules import DEFAULT_RULES, Rules
from claimhouse.operators.latest import get_latest_rows

CLAIM_REMITTANCE_COLUMNS = (
    "claimid",
    "eobpayerid",
    "total_paid_amount",
    "total_adjustment_amount",
)


def claim_units(charge_lines: DataFrame) -> DataFrame:
    """Return ``total_units`` per ``claimid``, rounding each line and skipping unparseable ones."""
    return merge_units(
        charge_lines.select("claimid", whole_number("units").alias("total_units"))
    )


def merge_units(totals: DataFrame) -> DataFrame:
    """Merge partial ``claim_units`` results into one row per claim."""
    units = try_cast_units(F.sum(widen_for_sum("total_units")))
    return totals.groupBy("claimid").agg(units.alias("total_units"))


def with_remittance_time(
    remittances: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add ``modified_at``, parsed from ``lastmodifieddate``, or null if it cannot be parsed."""
    modified_at = local_timestamp("lastmodifieddate", rules.time_formats)
    return remittances.withColumn("modified_at", modified_at)


def aggregate_claim_payments(
    remittances: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the total paid and adjustment amounts and the latest payer for each ``claimid``.

    In addition to ``CLAIM_REMITTANCE_COLUMNS``, the result includes the ``remittances`` count and
    the ``modified_at`` of the latest remittance.
    """
    payments = with_remittance_time(remittances, rules).select(
        "claimid",
        "modified_at",
        "eobpayerid",
        F.col("paidamount").alias("total_paid_amount"),
        F.col("totaladjustmentamount").alias("total_adjustment_amount"),
        F.lit(1).alias("remittances"),
    )
    return merge_payments(payments, rules)


def merge_payments(totals: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Merge partial ``aggregate_claim_payments`` results into one row per claim."""
    return get_latest_rows(
        totals,
        ["claimid"],
        ["modified_at"],
        ["eobpayerid"],
        nulls_latest=rules.nulls_latest,
        total_paid_amount=F.sum("total_paid_amount").cast(SUBTOTAL_TYPE),
        total_adjustment_amount=F.sum("total_adjustment_amount").cast(SUBTOTAL_TYPE),
        remittances=F.sum("remittances"),
    )
