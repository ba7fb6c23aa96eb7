"""The full load: stage the sources, build the star schema, validate it and clean up."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame

from claimhouse.model.dimensions import (
    DIM_DATE,
    DIM_FACILITY,
    DIM_PATIENT,
    DIM_PAYER,
    DIM_PROVIDER,
    DIMENSIONS,
)
from claimhouse.model.fact import (
    FACT_TABLE,
    STAR_TABLES,
    finalize_facts,
    assign_fact_ids,
    build_weighted_headers,
)
from claimhouse.model.rules import DEFAULT_RULES, Rules
from claimhouse.operators.numbering import NumberedRows
from claimhouse.plans import staging
from claimhouse.plans.claim_totals import store_totals, compute_claim_totals
from claimhouse.plans.dimension_tables import store_dimension
from claimhouse.plans.fact_table import record_origins, store_fact
from claimhouse.quality.keys import warn_of_duplicate_keys
from claimhouse.quality.validation import describe_failed_checks, validate_load
from claimhouse.runtime.session import run_concurrently
from claimhouse.sources.delivery import Delivery
from claimhouse.sources.namespace import Namespace
from claimhouse.sources.views import register_catalog_views

log = logging.getLogger(__name__)

# Keys of the load metadata stored in the warehouse.
LOAD_KEY = "load"
FINISHED_KEY = "finished"
LAST_FACT_ID_KEY = "last_fact_id"
CHECKS_KEY = "checks"
DATABASE_KEY = "database"


@dataclass(frozen=True)
class WarehouseLoad:
    """Rebuilds the five dimensions and the fact table in ``warehouse`` from ``sources``.

    A ``refreshable`` load also writes the ``state_`` tables needed to merge later deliveries. If
    ``database`` is set, the load ends by publishing the six tables there under the same names.

    Tables are committed atomically, and each step skips those that already exist. An interrupted
    load therefore resumes when rerun with the same arguments and source files. In every other case
    the load starts from scratch.

    Staging tables are written to the run's scratch space, so even a failed run leaves no copies of
    the sources in the warehouse. A resumed load stages the sources again.
    """

    sources: Delivery
    warehouse: Namespace
    rules: Rules = DEFAULT_RULES
    refreshable: bool = False
    database: str | None = None

    @cached_property
    def staging_area(self) -> Namespace:
        """The scratch namespace that holds this run's snapshot of the sources."""
        return Namespace.at(self.warehouse.spark, None)

    def run(self) -> dict[str, int | None]:
        """Run all steps and return the validation results."""
        self.start()
        try:
            self.stage()
            self.build_dimensions()
            self.build_fact()
            checks = self.validate()
        finally:
            self.drop_staging()
        self.finish()
        return checks

    def start(self) -> None:
        """Validate the source columns, then reset the warehouse unless this load is resuming."""
        self.sources.check_columns()
        version = self.sources.file_version()
        fingerprint = {
            "sources": version,
            "rules": self.rules.as_json(),
            "refreshable": self.refreshable,
        }
        if (
            version
            and self.warehouse.note(LOAD_KEY) == fingerprint
            and not self.warehouse.note(FINISHED_KEY)
        ):
            log.info(
                "Resuming a load that has stored %s", ", ".join(self.warehouse.tables())
            )
            return
        published_database = self.warehouse.note(DATABASE_KEY)
        with self.warehouse.transaction():
            self.warehouse.reset()
            self.warehouse.set_note(DATABASE_KEY, published_database)
            self.warehouse.set_note(LOAD_KEY, fingerprint)

    def stage(self) -> None:
        """Snapshot the sources."""
        staging.stage(self.sources, self.staging_area)

    def build_dimensions(self) -> None:
        """Build the missing dimensions concurrently; they depend on staging, not on each other."""
        staged = staging.read_staged_sources(self.staging_area)
        store = partial(store_dimension, self.warehouse, refreshable=self.refreshable)
        pending = [name for name in DIMENSIONS if name not in self.warehouse]
        run_concurrently(
            self.warehouse.spark,
            [partial(store, n, staged, self.rules) for n in pending],
        )

    def build_fact(self) -> None:
        """Build and write the fact table from the staging tables and the stored dimensions."""
        if FACT_TABLE in self.warehouse:
            return
        staged = staging.read_staged_sources(self.staging_area)
        base_facts, row_count = build_base_facts(self.warehouse, staged.claims)
        with self.warehouse.transaction():
            if self.refreshable:
                write_lineage = partial(record_origins, self.warehouse, base_facts)
                write_totals = partial(store_totals, self.warehouse, staged, self.rules)
                _, totals = run_concurrently(
                    self.warehouse.spark, [write_lineage, write_totals]
                )
            else:
                totals = compute_claim_totals(staged, self.rules)
            facts = finalize_facts(base_facts, *totals)
            store_fact(self.warehouse, facts, refreshable=self.refreshable)
            self.warehouse.set_note(LAST_FACT_ID_KEY, row_count)

    def validate(self) -> dict[str, int | None]:
        """Run the data quality checks, then log and persist the results. Failures are non-fatal."""
        claims = staging.read_staged_sources(self.staging_area).claims
        tables = map(self.warehouse.read, (FACT_TABLE, DIM_PROVIDER, DIM_PAYER))
        checks = validate_load(claims, *tables).first().asDict()
        log.info("Load checks: %s", checks)
        for failure in describe_failed_checks(checks):
            log.warning("Load check: %s", failure)
        if self.rules.unique_keys:
            for name in DIMENSIONS:
                warn_of_duplicate_keys(name, self.warehouse.read(name))
        self.warehouse.set_note(CHECKS_KEY, checks)
        return checks

    def drop_staging(self) -> None:
        """Drop the staging tables and free their storage."""
        staging.drop_staging(self.staging_area)
        self.staging_area.release()

    def finish(self) -> None:
        """Publish the tables and mark the load as finished."""
        publish_star_schema(self.warehouse, self.database)
        self.warehouse.set_note(FINISHED_KEY, True)
        self.warehouse.release()
        if unused := self.warehouse.unused_folders():
            log.info("%d folders of earlier runs are no longer used", len(unused))


def build_base_facts(warehouse: Namespace, claims: DataFrame) -> NumberedRows:
    """Join the claim headers to the stored dimensions and assign fact ids."""
    dimensions = map(warehouse.read, (DIM_FACILITY, DIM_PATIENT, DIM_DATE))
    return assign_fact_ids(build_weighted_headers(claims, *dimensions))


def publish_star_schema(warehouse: Namespace, database: str | None) -> None:
    """Register the current versions of the six tables as ``<database>.<table>`` catalog views.

    The database name is saved in the warehouse metadata, so the views stay up to date even if a
    later load omits it.
    """
    if database := database or warehouse.note(DATABASE_KEY):
        warehouse.set_note(DATABASE_KEY, database)
        register_catalog_views(warehouse, database, STAR_TABLES)
