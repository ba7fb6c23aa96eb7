"""Detect suspected duplicate payments and bills."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimhouse.functions.defaults import is_known_key, or_zero
from claimhouse.functions.money import GRAND_TOTAL_TYPE
from claimhouse.model.ledger import current_claims
from claimhouse.operators.ordered import OrderedGroups, previous_non_null
from claimhouse.operators.skew import find_hot_keys
from claimhouse.sources.schemas import REMITTANCES, SOURCE_COLUMNS

REBILLING_DAYS = 7

_DUPLICATE_BILL_KEYS = ("providerid", "patient_key", "totalcharges")


def repeated_remittances(remittances: DataFrame) -> DataFrame:
    """Return duplicated remittances with their count (``copies``) and ``excess_paid`` amount."""
    excess_paid = or_zero("paidamount") * (F.col("copies") - 1)
    return (
        remittances.groupBy(*SOURCE_COLUMNS[REMITTANCES])
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
        .withColumn("excess_paid", excess_paid.cast(GRAND_TOTAL_TYPE))
    )


def find_rebilled_claims(
    claims: DataFrame, within_days: int = REBILLING_DAYS
) -> DataFrame:
    """Find claims that repeat a facility, patient and amount within ``within_days`` days.

    Each claim is compared only with the previous match, so n matching bills yield n - 1 rows.
    """
    is_comparable = (
        F.col("providerid").isNotNull()
        & F.col("billeddate").isNotNull()
        & (F.col("totalcharges") > 0)
        & is_known_key("patient_key")
    )
    bills = current_claims(claims, _DUPLICATE_BILL_KEYS).filter(is_comparable)
    bills = bills.select(
        *_DUPLICATE_BILL_KEYS, F.struct("billeddate", "claimid").alias("bill")
    )
    hot_keys = find_hot_keys(claims.filter(is_comparable), *_DUPLICATE_BILL_KEYS)
    groups = OrderedGroups.of(
        bills, _DUPLICATE_BILL_KEYS, ["bill.billeddate", "bill.claimid"], hot_keys
    )
    return (
        groups.add(previous=previous_non_null("bill"))
        .rows()
        .select(
            "bill.claimid",
            F.col("previous.claimid").alias("previous_claimid"),
            F.datediff("bill.billeddate", "previous.billeddate").alias("days_apart"),
            "totalcharges",
        )
        .filter(F.col("days_apart") <= within_days)
    )
