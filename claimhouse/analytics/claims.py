"""Claim-level analytics: remittances, charge lines and comparisons within a hospital."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimhouse.functions.money import SUBTOTAL_TYPE
from claimhouse.model.details import aggregate_claim_payments, with_remittance_time
from claimhouse.model.ledger import (
    current_claims,
    is_priced_hospital_claim,
    with_payments,
)
from claimhouse.operators.ordered import (
    OrderedGroups,
    next_non_null,
    group_sum,
    previous_non_null,
    row_number,
    running_sum,
)
from claimhouse.operators.quantiles import exact_percentiles
from claimhouse.operators.skew import (
    find_hot_keys,
    join_small_table,
    repartition_hot_duplicates,
)
from claimhouse.runtime.scratch import materialize

OUTLIER_IQR_MULTIPLIER = 3

_QUARTILES = {"q1": 25, "q3": 75}


def remittance_history(remittances: DataFrame) -> DataFrame:
    """Rank each claim's remittances by recency and add claim-level totals."""
    base_cols = ("claimid", "eobpayerid", "paidamount", "totaladjustmentamount")
    hot_keys = find_hot_keys(remittances, "claimid")
    repartitioned = repartition_hot_duplicates(
        remittances.select(*base_cols, "lastmodifieddate"), hot_keys
    )
    records = with_remittance_time(repartitioned).select(*base_cols, "modified_at")
    recency_order = [
        F.desc_nulls_first("modified_at"),
        F.desc("eobpayerid"),
        F.desc("paidamount"),
    ]
    return (
        OrderedGroups.of(records, ["claimid"], recency_order, hot_keys)
        .add(
            recency_rank=row_number(),
            claim_paid=group_sum("paidamount"),
            claim_adjustment=group_sum("totaladjustmentamount"),
        )
        .rows()
        .select(
            "claimid",
            "recency_rank",
            "eobpayerid",
            "modified_at",
            "paidamount",
            F.col("claim_paid").cast(SUBTOTAL_TYPE),
            F.col("claim_adjustment").cast(SUBTOTAL_TYPE),
        )
    )


def summarize_charge_lines(charge_lines: DataFrame) -> DataFrame:
    """Compute the total, maximum, median and concentration of positive charge lines per claim."""
    charges = F.col("charges")
    positive_lines = charge_lines.filter(F.col("claimid").isNotNull() & (charges > 0))
    hot_keys = find_hot_keys(positive_lines, "claimid")
    amounts = repartition_hot_duplicates(
        positive_lines.select("claimid", "charges"), hot_keys
    )
    ranked = (
        OrderedGroups.of(amounts, ["claimid"], [charges.desc()], hot_keys)
        .add(
            place=row_number(),
            covered=running_sum(charges),
            lines=group_sum(F.lit(1)),
            whole=group_sum(charges),
        )
        .rows()
    )
    is_at_or_above_median = (F.col("lines") - F.col("place") + 1) * 2 >= F.col("lines")
    needed_for_80_percent = (F.col("covered") - charges) * 5 < F.col("whole") * 4
    return ranked.groupBy("claimid").agg(
        F.count("*").alias("line_count"),
        F.sum(charges).cast(SUBTOTAL_TYPE).alias("line_total"),
        F.max(charges).alias("largest_line"),
        F.min(F.when(is_at_or_above_median, charges)).alias("median_line"),
        F.count_if(needed_for_80_percent).alias("lines_for_80_percent"),
    )


def find_charge_outliers(
    claims: DataFrame, iqr_multiplier: float = OUTLIER_IQR_MULTIPLIER
) -> DataFrame:
    """Return claims whose charges exceed their hospital's ``Q3 + iqr_multiplier * IQR``."""
    priced_claims = materialize(
        current_claims(claims, ["providerid", "totalcharges"])
        .filter(is_priced_hospital_claim())
        .select("claimid", "providerid", "totalcharges")
    )
    hot_keys = find_hot_keys(priced_claims, "providerid")
    quartiles = exact_percentiles(
        priced_claims, ["providerid"], "totalcharges", _QUARTILES, hot_keys
    )
    upper_fence = F.col("q3") + (F.col("q3") - F.col("q1")) * Decimal(
        str(iqr_multiplier)
    )
    return (
        join_small_table(priced_claims, materialize(quartiles), "providerid", "inner")
        .filter(F.col("totalcharges") > upper_fence)
        .select(*priced_claims.columns, "q1", "q3")
    )


def find_closest_paid_claims(claims: DataFrame, remittances: DataFrame) -> DataFrame:
    """Match each claim with no remittances to its hospital's paid claim with the closest charge.

    Both sets are sorted together by charge, so only the nearest paid claim on either side is
    compared, which avoids a self-join.
    """
    headers = current_claims(claims, ["providerid", "totalcharges"])
    ledger = with_payments(
        headers.filter(is_priced_hospital_claim()),
        aggregate_claim_payments(remittances),
    )
    has_no_remittances = F.col("remittances") == 0
    is_paid = F.col("paid") > 0
    candidate = F.when(is_paid, F.struct("claimid", "totalcharges", "paid"))
    # Deduplicate paid claims by charge, keeping the lowest ID. Keep all claims with no remittances.
    charge_points = materialize(
        ledger.filter(has_no_remittances | is_paid)
        .groupBy(
            "providerid",
            "totalcharges",
            F.when(has_no_remittances, F.col("claimid")).alias("asking"),
        )
        .agg(F.min(candidate).alias("candidate"))
    )
    hot_keys = find_hot_keys(charge_points, "providerid")
    match = F.least(
        _candidate_with_distance("below"), _candidate_with_distance("above")
    )["candidate"]
    return (
        OrderedGroups.of(charge_points, ["providerid"], ["totalcharges"], hot_keys)
        .add(below=previous_non_null("candidate"), above=next_non_null("candidate"))
        .rows()
        .filter(F.col("asking").isNotNull())
        .select(
            F.col("asking").alias("claimid"),
            "providerid",
            "totalcharges",
            match["claimid"].alias("match_claimid"),
            match["totalcharges"].alias("match_charges"),
            match["paid"].alias("match_paid"),
        )
    )


def _candidate_with_distance(candidate_col: str) -> Column:
    candidate = F.col(candidate_col)
    distance = F.abs(candidate["totalcharges"] - F.col("totalcharges")).alias(
        "distance"
    )
    return F.when(
        candidate.isNotNull(), F.struct(distance, candidate.alias("candidate"))
    )
