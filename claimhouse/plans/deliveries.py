"""Exactly-once processing of deliveries."""

from __future__ import annotations

import logging
from collections.abc import Callable

from claimhouse.sources.namespace import Namespace

log = logging.getLogger(__name__)

_APPLIED_DELIVERIES_TABLE = "applied_deliveries"


def applied_deliveries(namespace: Namespace) -> list[str]:
    """Return the ids of the deliveries applied to the namespace, oldest first."""
    return namespace.note(_APPLIED_DELIVERIES_TABLE, [])


def apply_once(
    namespace: Namespace, delivery_id: str, apply: Callable[[], None]
) -> bool:
    """Run ``apply`` unless the delivery has already been applied; return whether it ran.

    The changes and the delivery id are committed in one transaction, so an interrupted run never
    leaves a delivery partially applied.
    """
    if delivery_id in applied_deliveries(namespace):
        log.info("Delivery %s is already in %s", delivery_id, namespace.location)
        return False
    with namespace.transaction():
        apply()
        namespace.set_note(
            _APPLIED_DELIVERIES_TABLE, [*applied_deliveries(namespace), delivery_id]
        )
    return True
