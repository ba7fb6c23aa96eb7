"""Payer analytics: paid amounts, days to pay, denials, regional mix and handoffs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimhouse.analytics.revenue import ledger_totals
from claimhouse.functions.defaults import UNKNOWN, or_unknown
from claimhouse.functions.money import safe_divide, total
from claimhouse.model.details import aggregate_claim_payments, with_remittance_time
from claimhouse.model.ledger import current_claims
from claimhouse.operators.combine import union_all
from claimhouse.operators.ordered import OrderedGroups, previous_non_null
from claimhouse.operators.quantiles import exact_percentiles
from claimhouse.operators.skew import (
    NO_HOT_KEYS,
    find_hot_keys,
    repartition_hot_duplicates,
)

TOP_PAYERS = 5


def build_scorecard(ledger: DataFrame, dim_payer: DataFrame) -> DataFrame:
    """Aggregate amounts and unpaid and underpaid claim counts by each claim's latest payer."""
    paid = F.col("paid")
    metrics = (
        ledger.filter(F.col("remittances") > 0)
        .groupBy("payer_id")
        .agg(
            *ledger_totals(),
            safe_divide(total(paid), total("totalcharges")).alias("paid_ratio"),
            F.count_if(paid <= 0).alias("unpaid_claims"),
            F.count_if((paid > 0) & (paid < F.col("estamtdue"))).alias(
                "underpaid_claims"
            ),
        )
    )
    enriched = metrics.join(
        dim_payer, F.col("payer_id") == F.col("dim_payer_id"), "left"
    )
    payer_name = or_unknown("payer_name").alias("payer_name")
    return enriched.select("payer_id", payer_name, *metrics.drop("payer_id").columns)


def compute_attribution_gap(remittances: DataFrame) -> DataFrame:
    """Compare each payer's actual payments with the amount attributed to it as the latest payer."""
    claim_remittances = remittances.filter(F.col("claimid").isNotNull())
    actual = claim_remittances.select("eobpayerid", "paidamount")
    attributed = aggregate_claim_payments(claim_remittances).select(
        "eobpayerid", "claimid", "total_paid_amount"
    )
    return (
        union_all([actual, attributed])
        .groupBy("eobpayerid")
        .agg(
            total("paidamount").alias("own_paid"),
            total("total_paid_amount").alias("credited_paid"),
            F.count("claimid").alias("credited_claims"),
        )
        .withColumn("gap", F.col("credited_paid") - F.col("own_paid"))
    )


def compute_days_to_pay(claims: DataFrame, remittances: DataFrame) -> DataFrame:
    """Compute the mean, median and p90 of days from billing to first payment for each payer."""
    first_payments = (
        with_remittance_time(remittances)
        .filter(F.col("eobpayerid").isNotNull() & (F.col("paidamount") > 0))
        .groupBy("claimid", "eobpayerid")
        .agg(F.min("modified_at").alias("first_paid"))
    )
    payment_lags = first_payments.join(current_claims(claims, []), "claimid").select(
        "eobpayerid", F.datediff("first_paid", "billed_date").alias("wait")
    )
    # Lags are whole days, so cardinality is low even for the largest payer.
    percentiles = {"median_days": 50, "p90_days": 90}
    summary = exact_percentiles(
        payment_lags, ["eobpayerid"], "wait", percentiles, NO_HOT_KEYS
    )
    return summary.withColumnsRenamed({"value_count": "claims", "mean": "mean_days"})


def compute_denial_recovery(remittances: DataFrame) -> DataFrame:
    """Compute denials, recoveries, recovered amount and mean days to recover for each payer.

    A claim is denied if the payer sent a remittance of exactly 0 before making any payment. Records
    without a claim ID, a payer ID or a parseable timestamp are excluded.
    """
    amount = F.col("paidamount")
    modified_at = F.col("modified_at")
    denied_at = F.col("refused_at")
    paid_at = F.col("paid_at")
    paid = F.col("paid")
    denials = (
        with_remittance_time(remittances)
        .dropna(subset=["claimid", "eobpayerid", "modified_at"])
        .groupBy("claimid", "eobpayerid")
        .agg(
            F.min(F.when(amount == 0, modified_at)).alias("refused_at"),
            F.min(F.when(amount > 0, modified_at)).alias("paid_at"),
            F.sum(amount).alias("paid"),
        )
        .filter(denied_at.isNotNull() & (paid_at.isNull() | (denied_at < paid_at)))
    )
    return denials.groupBy("eobpayerid").agg(
        F.count("*").alias("refused_claims"),
        F.count_if(paid > 0).alias("recovered_claims"),
        total(F.when(paid > 0, paid)).alias("recovered"),
        F.avg(F.when(paid > 0, F.datediff(paid_at, denied_at))).alias(
            "mean_days_to_recover"
        ),
    )


def compute_mix_by_region(ledger: DataFrame, limit: int = TOP_PAYERS) -> DataFrame:
    """Return each region's top payers and claim shares, excluding unknown regions and payers."""
    region_window = Window.partitionBy("region")
    return (
        ledger.filter((F.col("region") != UNKNOWN) & (F.col("payer_id") != UNKNOWN))
        .groupBy("region", "payer_id")
        .agg(F.count("*").alias("claims"))
        .select(
            "region",
            F.row_number()
            .over(region_window.orderBy(F.desc("claims"), "payer_id"))
            .alias("payer_rank"),
            "payer_id",
            "claims",
            safe_divide(F.col("claims"), F.sum("claims").over(region_window)).alias(
                "claim_share"
            ),
        )
        .filter(F.col("payer_rank") <= limit)
    )


def handoffs(remittances: DataFrame) -> DataFrame:
    """Count payer changes between consecutive remittances on a claim, by payer pair."""
    valid_remittances = remittances.dropna(subset=["claimid", "eobpayerid"])
    valid_remittances = valid_remittances.select(
        "claimid", "eobpayerid", "paidamount", "lastmodifieddate"
    )
    hot_keys = find_hot_keys(valid_remittances, "claimid")
    timestamped = (
        with_remittance_time(repartition_hot_duplicates(valid_remittances, hot_keys))
        .filter(F.col("modified_at").isNotNull())
        .select(
            "claimid",
            "modified_at",
            F.col("eobpayerid").alias("to_payer"),
            "paidamount",
        )
    )
    sort_order = ["modified_at", "to_payer", F.asc_nulls_last("paidamount")]
    return (
        OrderedGroups.of(timestamped, ["claimid"], sort_order, hot_keys)
        .add(from_payer=previous_non_null("to_payer"))
        .rows()
        .filter(F.col("from_payer") != F.col("to_payer"))
        .groupBy("from_payer", "to_payer")
        .agg(
            F.count("*").alias("handoffs"),
            F.count_distinct("claimid").alias("claims"),
            total("paidamount").alias("paid"),
        )
    )
