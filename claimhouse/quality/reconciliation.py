"""Source-to-warehouse reconciliation of dropped and double-counted rows and amounts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimhouse.functions.defaults import or_zero
from claimhouse.functions.money import GRAND_TOTAL_TYPE, SUBTOTAL_TYPE, total
from claimhouse.model.fact import FACILITY_ROW_COUNT
from claimhouse.model.ledger import current_claims
from claimhouse.operators.combine import combine_summaries, union_all
from claimhouse.operators.weights import ROW_WEIGHT
from claimhouse.sources.schemas import CHARGE_LINES, REMITTANCES


def orphan_details(
    claims: DataFrame, charge_lines: DataFrame, remittances: DataFrame
) -> DataFrame:
    """Return the row count and amount per detail table for each claim without a header.

    These rows never reach the fact table. An anti-join is avoided because Spark may push it below
    the aggregation and then shuffle every line of the largest claim to a single task.
    """
    header_ids = claims.select("claimid", F.lit(True).alias("has_header")).distinct()
    details = [
        (CHARGE_LINES, charge_lines, "charges"),
        (REMITTANCES, remittances, "paidamount"),
    ]
    return union_all(
        df.groupBy("claimid")
        .agg(
            F.count("*").alias("row_count"),
            F.sum(amount_column).cast(SUBTOTAL_TYPE).alias("amount"),
        )
        .join(header_ids, "claimid", "left")
        .filter(F.col("has_header").isNull())
        .select(F.lit(table).alias("table_name"), "claimid", "row_count", "amount")
        for table, df, amount_column in details
    )


def reconcile_fact_rows(claims: DataFrame, facts: DataFrame) -> DataFrame:
    """Return one row reconciling distinct claims with ``build_weighted_facts`` rows, by cause."""
    header_counts = claims.agg(
        F.count_distinct("claimid").alias("distinct_claims"),
        F.count_if(F.col("claimid").isNull()).alias("null_id_rows"),
        (F.count("claimid") - F.count_distinct("claimid")).alias("repeated_rows"),
    )
    fan_out_counts = facts.agg(
        or_zero(F.sum(F.col(FACILITY_ROW_COUNT) - 1)).alias("facility_extra_rows"),
        or_zero(F.sum(F.col(ROW_WEIGHT) - F.col(FACILITY_ROW_COUNT))).alias(
            "patient_extra_rows"
        ),
        or_zero(F.sum(ROW_WEIGHT)).alias("fact_rows"),
    )
    return combine_summaries(header_counts, fan_out_counts)


def reconcile_paid_amounts(remittances: DataFrame, facts: DataFrame) -> DataFrame:
    """Return one row reconciling the paid totals of the remittances and the fact table.

    ``facts`` is the output of ``build_weighted_facts``; only claim ids and row weights are used.
    """
    claim_totals = (
        union_all(
            [
                remittances.select("claimid", "paidamount"),
                facts.select("claimid", ROW_WEIGHT),
            ]
        )
        .groupBy("claimid")
        .agg(F.sum("paidamount").alias("paid"), F.sum(ROW_WEIGHT).alias("fact_rows"))
    )
    paid = F.col("paid")
    fact_rows = F.col("fact_rows")
    has_claim_id = F.col("claimid").isNotNull()
    return claim_totals.agg(
        total(paid).alias("source_paid"),
        total(F.when(~has_claim_id, paid)).alias("without_claimid"),
        total(F.when(has_claim_id & fact_rows.isNull(), paid)).alias("without_header"),
        total(F.when(has_claim_id, paid * (fact_rows - 1))).alias("counted_again"),
        total(F.when(has_claim_id, paid * fact_rows)).alias("fact_paid"),
    )


def find_charge_line_mismatches(
    claims: DataFrame, charge_lines: DataFrame
) -> DataFrame:
    """Find claims whose latest header total and line total differ; ``finding`` gives the reason."""
    line_totals = charge_lines.groupBy("claimid").agg(
        F.count("*").alias("line_count"),
        F.sum("charges").cast(SUBTOTAL_TYPE).alias("line_total"),
    )
    comparison = (
        current_claims(claims, ["totalcharges"])
        .join(line_totals, "claimid", "left")
        .select(
            "claimid",
            "totalcharges",
            or_zero("line_count").alias("line_count"),
            "line_total",
            (F.col("totalcharges") - F.col("line_total"))
            .cast(GRAND_TOTAL_TYPE)
            .alias("difference"),
        )
    )
    return comparison.withColumn("finding", _classify_line_mismatch()).filter(
        F.col("finding").isNotNull()
    )


def _classify_line_mismatch() -> Column:
    return (
        F.when(F.col("line_count") == 0, "no_lines")
        .when(F.col("difference").isNull(), "missing_amount")
        .when(F.col("difference") != 0, "mismatch")
    )
