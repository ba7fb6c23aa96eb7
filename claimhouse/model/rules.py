"""Configuration for handling dirty data during a load."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    """Warehouse rules for handling duplicate keys and missing timestamps.

    Attributes:
        unique_keys: Deduplicate to the minimum row per patient id and per facility id. By default
            all distinct rows are kept, so duplicate keys fan out the matching fact rows.
        nulls_latest: Treat a null or unparseable timestamp as the most recent when selecting the
            latest row. Disable to prefer rows with a valid timestamp.
        time_formats: Spark datetime patterns for remittance timestamps that are not ISO 8601.
    """

    unique_keys: bool = False
    nulls_latest: bool = True
    time_formats: Sequence[str] = ()

    def as_json(self) -> dict[str, object]:
        """Return the rules as a JSON-serializable dict; restore them with ``Rules(**value)``."""
        return {**vars(self), "time_formats": list(self.time_formats)}


DEFAULT_RULES = Rules()
