"""The six dashboard reports.

``fact`` may be the stored fact table or weighted facts built directly from the sources. It is
pre-aggregated by foreign key before each dimension join, so a large hospital, patient or payer
cannot skew the join. Fact rows with no matching dimension key are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimhouse.functions.dates import in_year
from claimhouse.functions.defaults import UNKNOWN
from claimhouse.functions.money import GRAND_TOTAL_TYPE, SUBTOTAL_TYPE
from claimhouse.functions.units import try_cast_units, widen_for_sum
from claimhouse.operators.weights import (
    ROW_WEIGHT,
    copies,
    expand,
    split_into_chunks,
    weighted_value,
)

DEFAULT_YEAR = 2022
TOP_PAYERS_BY_CLAIMS = 5
TOP_PAYERS_BY_PAID = 10

# Explode weighted rows in chunks to avoid allocating an array as long as the row's weight.
_COPIES_PER_CHUNK = 4096


def charges_by_region(fact: DataFrame, dim_facility: DataFrame) -> DataFrame:
    """Return ``total_charges`` per known ``region``, in descending order."""
    regions = dim_facility.filter(F.col("region") != UNKNOWN).select(
        "dim_facility_id", "region"
    )
    totals = _total_by_label(
        fact, "facility_id", weighted_value(fact, "totalcharges"), regions
    )
    report = totals.select(
        "region", F.col("total").cast(SUBTOTAL_TYPE).alias("total_charges")
    )
    return report.orderBy(F.desc_nulls_first("total_charges"), "region")


def claims_by_admission_type(fact: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """Return ``num_claims`` per ``admission_type`` in ``dim_patient``, in descending order."""
    admission_types = dim_patient.select("dim_patient_id", "admission_type")
    report = _total_by_label(fact, "patient_id", copies(fact), admission_types)
    return report.orderBy(F.desc("total"), "admission_type").toDF(
        "admission_type", "num_claims"
    )


def units_by_quarter(fact: DataFrame, year: int = DEFAULT_YEAR) -> DataFrame:
    """Return ``total_units`` per ``quarter`` for the given year.

    The fact has ``billed_date``, so the year filter applies at the scan with no ``dim_date`` join.
    """
    return (
        fact.filter(in_year(F.col("billed_date"), year))
        .groupBy(F.quarter("billed_date").alias("quarter"))
        .agg(
            try_cast_units(F.sum(widen_for_sum("total_units") * copies(fact))).alias(
                "total_units"
            )
        )
        .orderBy("quarter")
    )


def top_payers_by_claims(
    fact: DataFrame, dim_payer: DataFrame, limit: int = TOP_PAYERS_BY_CLAIMS
) -> DataFrame:
    """Return the top ``payer`` names by fact row count, combining IDs that share a name."""
    return _top_payers(fact, dim_payer, copies(fact), limit).toDF("payer", "num_claims")


def top_payers_by_paid(
    fact: DataFrame, dim_payer: DataFrame, limit: int = TOP_PAYERS_BY_PAID
) -> DataFrame:
    """Return the top payers by ``total_paid``, attributing each claim to its latest payer."""
    top_payers = _top_payers(
        fact, dim_payer, weighted_value(fact, "total_paid_amount"), limit
    )
    return top_payers.select(
        "payer_name", F.col("total").cast(GRAND_TOTAL_TYPE).alias("total_paid")
    )


def paid_vs_charges(fact: DataFrame) -> DataFrame:
    """Return the billed and paid amounts for each fact row where both are positive."""
    return expand(
        split_into_chunks(scatter_points(fact), "_run", _COPIES_PER_CHUNK).drop("_run")
    )


def scatter_points(fact: DataFrame) -> DataFrame:
    """Return the ``paid_vs_charges`` points, keeping any row weights instead of expanding them."""
    positive_df = fact.filter(
        (F.col("totalcharges") > 0) & (F.col("total_paid_amount") > 0)
    )
    weight_cols = [ROW_WEIGHT] if ROW_WEIGHT in fact.columns else []
    return positive_df.select("totalcharges", "total_paid_amount", *weight_cols)


def _top_payers(
    fact: DataFrame, dim_payer: DataFrame, measure: Column, limit: int
) -> DataFrame:
    payer_names = dim_payer.select("dim_payer_id", "payer_name")
    totals = _total_by_label(fact, "payer_id", measure, payer_names)
    return totals.orderBy(F.desc_nulls_first("total"), "payer_name").limit(limit)


def _total_by_label(
    fact: DataFrame, foreign_key: str, measure: Column, labels: DataFrame
) -> DataFrame:
    """Sum ``measure`` per label as ``total``. ``labels`` holds (dimension ID, label) pairs."""
    id_col, label_col = labels.columns
    totals_by_key = fact.groupBy(foreign_key).agg(F.sum(measure)).toDF(id_col, "total")
    return (
        totals_by_key.join(labels.groupBy(id_col, label_col).count(), id_col)
        .groupBy(label_col)
        .agg(F.sum(F.col("total") * F.col("count")).alias("total"))
    )
