"""Stage raw snapshots of the sources so that every step of a load reads the same rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimhouse.sources.delivery import Delivery
from claimhouse.sources.layout import BULK_LAYOUT
from claimhouse.sources.namespace import Namespace
from claimhouse.sources.schemas import SOURCE_COLUMNS

STAGING_TABLES = {table: f"{table}_staging" for table in SOURCE_COLUMNS}


def stage(sources: Delivery, namespace: Namespace) -> dict[str, DataFrame]:
    """Overwrite each staging table with a full copy of its source table."""
    snapshots = {STAGING_TABLES[table]: df for table, df in sources.tables().items()}
    return namespace.replace_all(snapshots, BULK_LAYOUT)


def read_staged_sources(namespace: Namespace) -> Delivery:
    """Return a ``Delivery`` backed by the staging tables."""
    return Delivery(lambda table: namespace.read(STAGING_TABLES[table]))


def drop_staging(namespace: Namespace) -> None:
    """Drop the staging tables if they exist."""
    namespace.drop(*STAGING_TABLES.values())
