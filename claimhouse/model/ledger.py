"""The claim ledger: exactly one row per claim, for analyses that must avoid double counting.

The fact table keeps every header row and fans out on duplicate dimension keys. The ledger
deduplicates to the latest header per claim and one record per facility.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimhouse.functions.dates import to_calendar_date
from claimhouse.functions.defaults import UNKNOWN, or_unknown, or_zero
from claimhouse.model.details import aggregate_claim_payments, claim_units
from claimhouse.model.dimensions import HEADER_TIME_COLUMNS, dim_facility
from claimhouse.model.rules import Rules
from claimhouse.operators.latest import get_latest_rows
from claimhouse.operators.skew import join_small_table
from claimhouse.sources.delivery import Delivery
from claimhouse.sources.schemas import CLAIMS, SOURCE_COLUMNS

# Header columns used as tiebreakers between versions of a claim, in comparison order.
HEADER_VALUE_COLUMNS = tuple(
    c for c in SOURCE_COLUMNS[CLAIMS] if c not in ("claimid", *HEADER_TIME_COLUMNS)
)

LEDGER_HEADER_COLUMNS = ("providerid", "totalcharges", "estamtdue")
LEDGER_COLUMNS = (
    "claimid",
    "providerid",
    "billed_date",
    "totalcharges",
    "estamtdue",
    "total_units",
    "remittances",
    "payer_id",
    "paid",
    "adjusted",
)
FACILITY_ATTRIBUTES = ("hospitaltype", "region")


def get_tiebreaker_columns(columns: Sequence[str]) -> tuple[str, ...]:
    """Return the tiebreakers needed to resolve ``columns`` for a claim's latest header.

    Tiebreakers after the last requested column cannot affect the result, so they need not be read
    or shuffled.
    """
    return HEADER_VALUE_COLUMNS[
        : max((HEADER_VALUE_COLUMNS.index(c) + 1 for c in columns), default=0)
    ]


def current_claims(
    claims: DataFrame, columns: Sequence[str] = HEADER_VALUE_COLUMNS
) -> DataFrame:
    """Return the latest header for each claim, with ``billed_date`` and a ``versions`` count.

    The result includes ``claimid``, the ``HEADER_TIME_COLUMNS`` and at least the given ``columns``.
    """
    valid_claims = claims.filter(F.col("claimid").isNotNull())
    latest = get_latest_rows(
        valid_claims,
        ["claimid"],
        HEADER_TIME_COLUMNS,
        get_tiebreaker_columns(columns),
        versions=F.count("*"),
    )
    return latest.withColumn("billed_date", to_calendar_date("billeddate"))


def with_units(ledger: DataFrame, units: DataFrame) -> DataFrame:
    """Add ``total_units`` from ``claim_units``; null for claims with no parseable charge line."""
    return ledger.join(units, "claimid", "left")


def with_payments(ledger: DataFrame, payments: DataFrame) -> DataFrame:
    """Add the ``remittances``, ``payer_id``, ``paid`` and ``adjusted`` columns.

    ``payments`` is the output of ``aggregate_claim_payments``.
    """
    return ledger.join(payments, "claimid", "left").select(
        *ledger.columns,
        or_zero("remittances").alias("remittances"),
        or_unknown("eobpayerid").alias("payer_id"),
        or_zero("total_paid_amount").alias("paid"),
        or_zero("total_adjustment_amount").alias("adjusted"),
    )


def with_facility(df: DataFrame, facilities: DataFrame) -> DataFrame:
    """Join ``FACILITY_ATTRIBUTES`` on ``providerid``, using ``'unknown'`` for unmatched rows."""
    unique_facilities = dim_facility(facilities, Rules(unique_keys=True))
    lookup = unique_facilities.select(
        F.col("dim_facility_id").alias("providerid"), *FACILITY_ATTRIBUTES
    )
    return join_small_table(df, lookup, "providerid").fillna(
        UNKNOWN, FACILITY_ATTRIBUTES
    )


def build_ledger_from_sources(
    sources: Delivery,
    header_columns: Sequence[str] = LEDGER_HEADER_COLUMNS,
    *,
    units: bool = False,
    payments: bool = False,
    facility: bool = False,
) -> DataFrame:
    """Build the ledger with ``header_columns`` and only the requested optional joins.

    Each input is already aggregated to one row per claim and partitioned by ``claimid``, so joins
    on that key need no additional shuffle and cannot be skewed.
    """
    ledger = current_claims(sources.claims, header_columns)
    if units:
        ledger = with_units(ledger, claim_units(sources.charge_lines))
    if payments:
        ledger = with_payments(ledger, aggregate_claim_payments(sources.remittances))
    if facility:
        ledger = with_facility(ledger, sources.facilities)
    return ledger


def is_priced_hospital_claim() -> Column:
    """Match claims with a provider and a positive charge, for comparisons within a hospital."""
    return F.col("providerid").isNotNull() & (F.col("totalcharges") > 0)
