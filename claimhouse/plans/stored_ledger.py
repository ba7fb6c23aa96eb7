"""Persist the claim ledger as a table and upsert deliveries into it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimhouse.functions.dates import to_calendar_date
from claimhouse.model.dimensions import HEADER_TIME_COLUMNS
from claimhouse.model.ledger import (
    LEDGER_COLUMNS,
    LEDGER_HEADER_COLUMNS,
    current_claims,
    get_tiebreaker_columns,
    with_payments,
    with_units,
)
from claimhouse.operators.combine import union_all
from claimhouse.operators.latest import get_latest_rows
from claimhouse.plans.claim_totals import (
    ClaimTotals,
    add_to_totals,
    delivered_claim_ids,
    store_totals,
)
from claimhouse.plans.deliveries import applied_deliveries, apply_once
from claimhouse.sources.delivery import Delivery
from claimhouse.sources.layout import DEFAULT_LAYOUT
from claimhouse.sources.namespace import Namespace
from claimhouse.sources.schemas import CHARGE_LINES, CLAIMS, REMITTANCES

LEDGER_TABLE = "claim_ledger"

# Stored alongside the ledger columns to determine whether an incoming header is newer.
_HEADER_VALUE_COLUMNS = get_tiebreaker_columns(LEDGER_HEADER_COLUMNS)
_HEADER_COLUMNS = ("claimid", *HEADER_TIME_COLUMNS, *_HEADER_VALUE_COLUMNS)


def store_ledger(namespace: Namespace, sources: Delivery) -> None:
    """Reset the namespace and write the ledger built from ``sources``."""
    with namespace.transaction():
        namespace.reset()
        headers = current_claims(sources.claims, LEDGER_HEADER_COLUMNS).select(
            *_HEADER_COLUMNS
        )
        entries = _build_ledger_entries(headers, store_totals(namespace, sources))
        null_change = F.lit(None).cast(
            "struct<delivery_id: string, change_type: string>"
        )
        bucketed_layout = DEFAULT_LAYOUT.bucketed_by("claimid", namespace.spark)
        namespace.replace(
            LEDGER_TABLE,
            entries.withColumn("last_change", null_change),
            bucketed_layout,
        )


def upsert_ledger(
    namespace: Namespace, delivery: Delivery, delivery_id: str | None = None
) -> bool:
    """Upsert a delivery into the ledger table; return False if already applied.

    Only the delivery's claims are computed and shuffled; the rest are copied bucket by bucket.
    ``delivery_id`` defaults to a fingerprint of the delivery's rows.
    """
    delivery_id = delivery_id or delivery.fingerprint(CLAIMS, CHARGE_LINES, REMITTANCES)
    return apply_once(
        namespace,
        delivery_id,
        partial(_merge_delivery, namespace, delivery, delivery_id),
    )


def read_ledger(namespace: Namespace) -> DataFrame:
    """Read the ledger, including each claim's ``change_type`` in the latest delivery."""
    last_delivery = applied_deliveries(namespace)[-1:]
    in_last_delivery = F.col("last_change.delivery_id").isin(last_delivery)
    change_type = F.when(in_last_delivery, F.col("last_change.change_type")).otherwise(
        "unchanged"
    )
    return namespace.read(LEDGER_TABLE).select(
        *LEDGER_COLUMNS, change_type.alias("change_type")
    )


def _merge_delivery(namespace: Namespace, delivery: Delivery, delivery_id: str) -> None:
    entry = F.struct(*LEDGER_COLUMNS)
    claim_ids = delivered_claim_ids(delivery)
    existing = namespace.read(LEDGER_TABLE, only=claim_ids)
    incoming = delivery.claims.select(*_HEADER_COLUMNS).dropna(subset="claimid")
    versions = union_all(
        [existing.select(*_HEADER_COLUMNS, entry.alias("before")), incoming]
    )
    headers = get_latest_rows(
        versions,
        ["claimid"],
        HEADER_TIME_COLUMNS,
        _HEADER_VALUE_COLUMNS,
        before=F.max("before"),
    )
    change_type = (
        F.when(F.col("before").isNull(), "inserted")
        .when(F.col("before").eqNullSafe(entry), "unchanged")
        .otherwise("updated")
    )
    change = F.struct(
        F.lit(delivery_id).alias("delivery_id"), change_type.alias("change_type")
    )
    entries = _build_ledger_entries(
        headers, add_to_totals(namespace, delivery, claim_ids)
    )
    namespace.rewrite_with(LEDGER_TABLE, entries.withColumn("last_change", change))


def _build_ledger_entries(headers: DataFrame, totals: ClaimTotals) -> DataFrame:
    dated_headers = headers.withColumn("billed_date", to_calendar_date("billeddate"))
    return with_payments(with_units(dated_headers, totals.units), totals.payments)
