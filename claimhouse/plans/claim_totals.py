"""Per-claim totals that are updated incrementally, without rereading earlier detail rows.

The totals include claims with no header yet, so their details count as soon as the header arrives.
Each delivery appends its own subtotals, bucketed by claim, so existing data is never shuffled or
rewritten.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from claimhouse.model.details import (
    aggregate_claim_payments,
    claim_units,
    merge_payments,
    merge_units,
)
from claimhouse.model.rules import DEFAULT_RULES, Rules
from claimhouse.operators.combine import union_all
from claimhouse.runtime.scratch import materialize
from claimhouse.runtime.session import run_concurrently
from claimhouse.sources.delivery import Delivery
from claimhouse.sources.layout import BULK_LAYOUT
from claimhouse.sources.namespace import Namespace

_UNITS_TABLE = "state_claim_units"
_PAYMENTS_TABLE = "state_claim_payments"


class ClaimTotals(NamedTuple):
    units: DataFrame
    payments: DataFrame


def compute_claim_totals(
    sources: Delivery, rules: Rules = DEFAULT_RULES
) -> ClaimTotals:
    """Aggregate the units and payments in the sources per claim."""
    units = claim_units(sources.charge_lines)
    return ClaimTotals(units, aggregate_claim_payments(sources.remittances, rules))


def store_totals(
    namespace: Namespace, sources: Delivery, rules: Rules = DEFAULT_RULES
) -> ClaimTotals:
    """Overwrite the state tables with the sources' claim totals and return the stored tables."""
    tables = dict(
        zip(
            (_UNITS_TABLE, _PAYMENTS_TABLE),
            compute_claim_totals(sources, rules),
            strict=True,
        )
    )
    bucketed_layout = BULK_LAYOUT.bucketed_by("claimid", namespace.spark)
    return ClaimTotals(*namespace.replace_all(tables, bucketed_layout).values())


def delivered_claim_ids(delivery: Delivery) -> DataFrame:
    """Return the distinct non-null claim ids in the headers, charge lines and remittances."""
    tables = (delivery.claims, delivery.charge_lines, delivery.remittances)
    return materialize(
        union_all(table.select("claimid") for table in tables).dropna().distinct()
    )


def add_to_totals(
    namespace: Namespace,
    delivery: Delivery,
    claim_ids: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> ClaimTotals:
    """Append a delivery's subtotals and return the updated totals for ``claim_ids``.

    ``claim_ids`` must include every claim that has detail rows in the delivery.
    """

    def append_and_merge(
        table: str, subtotals: DataFrame, merge: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        namespace.append(table, subtotals)
        return merge(namespace.read(table, only=claim_ids))

    units, payments = compute_claim_totals(delivery, rules)
    tasks = [
        partial(append_and_merge, _UNITS_TABLE, units, merge_units),
        partial(
            append_and_merge,
            _PAYMENTS_TABLE,
            payments,
            partial(merge_payments, rules=rules),
        ),
    ]
    return ClaimTotals(*run_concurrently(namespace.spark, tasks))
