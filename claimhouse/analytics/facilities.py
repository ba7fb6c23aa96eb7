"""Hospital analytics: peer benchmarks, top claims and patient flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimhouse.functions.defaults import is_known_key
from claimhouse.functions.money import safe_divide
from claimhouse.model.details import aggregate_claim_payments
from claimhouse.model.ledger import (
    FACILITY_ATTRIBUTES,
    current_claims,
    is_priced_hospital_claim,
    with_payments,
)
from claimhouse.operators.ordered import OrderedGroups, previous_non_null
from claimhouse.operators.pagerank import page_rank
from claimhouse.operators.skew import find_hot_keys, join_small_table
from claimhouse.runtime.scratch import materialize

TOP_CLAIMS = 10


def benchmark(ledger: DataFrame) -> DataFrame:
    """Compare each hospital's mean charge with that of its peers of the same type and region.

    Peer totals are the group totals minus the hospital's own, which avoids a self-join.
    """
    peer_window = Window.partitionBy(*FACILITY_ATTRIBUTES)
    claims = F.col("claims")
    charges = F.col("charges")
    peer_mean = safe_divide(
        F.sum(charges).over(peer_window) - charges,
        F.sum(claims).over(peer_window) - claims,
    )
    return (
        ledger.filter(is_priced_hospital_claim())
        .groupBy("providerid", *FACILITY_ATTRIBUTES)
        .agg(F.count("*").alias("claims"), F.sum("totalcharges").alias("charges"))
        .withColumns(
            {"mean_charge": safe_divide(charges, claims), "peer_mean_charge": peer_mean}
        )
        .withColumn(
            "charge_index", safe_divide(F.col("mean_charge"), F.col("peer_mean_charge"))
        )
        .drop("charges")
    )


def get_top_claims(
    claims: DataFrame, remittances: DataFrame, limit: int = TOP_CLAIMS
) -> DataFrame:
    """Return each hospital's top claims by total charges, with their paid amounts.

    Spark applies the rank filter within each partition before the shuffle, so a large hospital
    shuffles only its top rows per partition. Remittances are aggregated for the top claims only.
    """
    charge_window = Window.partitionBy("providerid").orderBy(
        F.desc("totalcharges"), "claimid"
    )
    top_claims = materialize(
        current_claims(claims, ["providerid", "totalcharges"])
        .dropna(subset=["providerid", "totalcharges"])
        .withColumn("charge_rank", F.row_number().over(charge_window))
        .filter(F.col("charge_rank") <= limit)
        .select("providerid", "charge_rank", "claimid", "totalcharges")
    )
    payments = aggregate_claim_payments(
        join_small_table(remittances, top_claims, "claimid", "left_semi")
    )
    return with_payments(top_claims, payments).select(*top_claims.columns, "paid")


def patient_moves(claims: DataFrame) -> DataFrame:
    """Count patient transitions from ``source`` to ``target`` hospital on consecutive claims."""
    has_required_fields = (
        F.col("providerid").isNotNull()
        & F.col("billeddate").isNotNull()
        & is_known_key("uniquepatient_key")
    )
    visits = (
        current_claims(claims, ["providerid", "uniquepatient_key"])
        .filter(has_required_fields)
        .select(
            "uniquepatient_key",
            "billeddate",
            "claimid",
            F.col("providerid").alias("target"),
        )
    )
    hot_keys = find_hot_keys(claims.filter(has_required_fields), "uniquepatient_key")
    return (
        OrderedGroups.of(
            visits, ["uniquepatient_key"], ["billeddate", "claimid"], hot_keys
        )
        .add(source=previous_non_null("target"))
        .rows()
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def rank_facilities_by_flow(claims: DataFrame) -> DataFrame:
    """Compute each hospital's inflow, outflow and PageRank ``score`` in the patient flow graph."""
    return page_rank(patient_moves(claims)).withColumnsRenamed(
        {"node": "providerid", "weight_in": "moves_in", "weight_out": "moves_out"}
    )
