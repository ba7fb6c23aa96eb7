"""Utilization analytics: volume trends and admission mix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimhouse.functions.defaults import is_known_key, or_zero
from claimhouse.functions.money import safe_divide, total
from claimhouse.functions.units import try_cast_units, widen_for_sum
from claimhouse.model.dimensions import admission_codes
from claimhouse.model.ledger import current_claims
from claimhouse.runtime.scratch import materialize

TRAILING_DAYS = 28


def compute_quarterly_units_trend(ledger: DataFrame) -> DataFrame:
    """Aggregate units by region and quarter, with prior-quarter and prior-year values."""
    quarter_window = Window.partitionBy("region").orderBy(
        F.col("year") * 4 + F.col("quarter")
    )

    def lag_units(quarters: int) -> Column:
        return F.first("units").over(quarter_window.rangeBetween(-quarters, -quarters))

    billed_date = F.col("billed_date")
    units = try_cast_units(or_zero(F.sum(widen_for_sum("total_units"))))
    return (
        ledger.filter(billed_date.isNotNull())
        .groupBy(
            "region",
            F.year(billed_date).alias("year"),
            F.quarter(billed_date).alias("quarter"),
        )
        .agg(F.count("*").alias("claims"), units.alias("units"))
        .withColumn("previous_quarter_units", lag_units(1))
        .withColumn("previous_year_units", lag_units(4))
    )


def build_daily_series(claims: DataFrame) -> DataFrame:
    """Return rolling claim and patient counts for every day from the first claim to the last.

    Rolling counts are running sums of daily deltas, which avoids duplicating each claim into
    every window that contains it.
    """
    deltas = materialize(_compute_daily_deltas(claims))
    billed_days = deltas.filter(F.col("claims") > 0)
    date_range = billed_days.agg(F.sequence(F.min("day"), F.max("day")).alias("days"))
    # An unpartitioned window is safe here because there is only one row per day.
    day_window = Window.orderBy("day")
    return (
        date_range.select(F.explode("days").alias("day"))
        .join(deltas, "day", "left")
        .fillna(0)
        .select(
            F.col("day").alias("billed_date"),
            "claims",
            F.sum("claims")
            .over(day_window.rowsBetween(1 - TRAILING_DAYS, 0))
            .alias("claims_28d"),
            F.sum("patients").over(day_window).alias("patients_28d"),
        )
    )


def admission_mix(claims: DataFrame) -> DataFrame:
    """Aggregate claims and charges by the admission type and source on the latest claim header."""
    type_total = F.sum("claims").over(Window.partitionBy("admission_type"))
    return (
        current_claims(claims, ["totalcharges", "admissiontype", "admissionsource"])
        .groupBy(*admission_codes())
        .agg(F.count("*").alias("claims"), total("totalcharges").alias("billed"))
        .withColumn("share_of_type", safe_divide(F.col("claims"), type_total))
    )


def _compute_daily_deltas(claims: DataFrame) -> DataFrame:
    """Compute the ``claims`` billed and the net change in active ``patients`` for each ``day``.

    Each visit emits +1 on its date and -1 at the next visit or window expiry, whichever is first.
    Visits are distinct days, so rows per patient are bounded regardless of claim volume.
    """
    patient = F.when(is_known_key("patient_key"), F.col("patient_key")).alias("patient")
    visits = (
        current_claims(claims, ["patient_key"])
        .filter(F.col("billed_date").isNotNull())
        .groupBy(patient, "billed_date")
        .agg(F.count("*").alias("claims"))
    )
    next_visit = F.lead("billed_date").over(
        Window.partitionBy("patient").orderBy("billed_date")
    )
    patient_delta = F.col("patient").isNotNull().cast("int")
    entry_event = (F.col("billed_date"), F.col("claims"), patient_delta)
    exit_event = (F.col("expires"), F.lit(0).cast("bigint"), -patient_delta)
    return (
        visits.withColumn(
            "expires", F.least(next_visit, F.date_add("billed_date", TRAILING_DAYS))
        )
        .select(
            F.stack(F.lit(2), *entry_event, *exit_event).alias(
                "day", "claims", "patients"
            )
        )
        .groupBy("day")
        .agg(F.sum("claims").alias("claims"), F.sum("patients").alias("patients"))
    )
