"""Job entry points that load a folder of source tables and return the stored data or a summary.

``location`` is the target namespace and defaults to scratch space. The refresh jobs first load the
base tables and then apply the ``_delta`` tables from the same folder.
"""

from __future__ import annotations

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimhouse.model import dimensions
from claimhouse.model.fact import FACT_TABLE, FACT_ID, with_dimension_attributes
from claimhouse.model.rules import Rules
from claimhouse.operators.combine import union_all
from claimhouse.plans import dimension_tables, staging, stored_ledger
from claimhouse.plans.publish import REPORT_MEASURES, publish_dashboard
from claimhouse.plans.rebuild import WarehouseLoad
from claimhouse.plans.refresh import refresh_warehouse
from claimhouse.quality.comparison import compare_warehouses
from claimhouse.quality.control_totals import (
    fact_totals_by_year,
    summarize_report_totals,
    summarize_published_tables,
    summarize_warehouse_tables,
)
from claimhouse.quality.profile import profile_table_sizes
from claimhouse.reports import dashboard
from claimhouse.runtime.scratch import materialize
from claimhouse.runtime.session import run_concurrently
from claimhouse.sources.delivery import DELTA_SUFFIX, SECOND_DELTA_SUFFIX, Delivery
from claimhouse.sources.namespace import Namespace


def stage_sources(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Snapshot the four sources into staging tables and return the staged table sizes."""
    sources = Delivery.from_folder(spark, source_dir)
    return profile_table_sizes(staging.stage(sources, Namespace.at(spark, location)))


def warehouse_rebuild(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Run a full load and return the row and key counts of each resulting table."""
    warehouse = Namespace.at(spark, location)
    WarehouseLoad(Delivery.from_folder(spark, source_dir), warehouse).run()
    return summarize_warehouse_tables(warehouse)


def warehouse_rebuild_unique_keys(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Run a full load with unique keys and return the facts with their dimension attributes.

    Dimensions are deduplicated by id, and non-null timestamps take precedence over nulls.
    """
    warehouse = Namespace.at(spark, location)
    rules = Rules(unique_keys=True, nulls_latest=False)
    WarehouseLoad(Delivery.from_folder(spark, source_dir), warehouse, rules).run()
    return _read_facts_with_attributes(
        warehouse,
        dim_provider=["attending_npi"],
        dim_facility=["bedsize", "region"],
        dim_patient=["unique_patient_key", "admission_type", "admission_source"],
        dim_payer=["payer_name"],
    )


def warehouse_restart(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Simulate a failure before the fact build, resume the load, and return fact totals by year."""
    sources = Delivery.from_folder(spark, source_dir)
    interrupted_load = WarehouseLoad(sources, Namespace.at(spark, location))
    interrupted_load.start()
    interrupted_load.stage()
    interrupted_load.build_dimensions()

    warehouse = Namespace(spark, interrupted_load.warehouse.location)
    WarehouseLoad(sources, warehouse).run()
    return fact_totals_by_year(warehouse.read(FACT_TABLE))


def warehouse_refresh(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Load the warehouse, merge the next delivery, and return the facts without the id column."""
    return (
        _load_and_refresh(spark, source_dir, location, DELTA_SUFFIX)
        .read(FACT_TABLE)
        .drop(FACT_ID)
    )


def warehouse_refresh_twice(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Load the warehouse, merge two deliveries in order, and return facts with their attributes."""
    return _read_facts_with_attributes(
        _load_and_refresh(
            spark, source_dir, location, DELTA_SUFFIX, SECOND_DELTA_SUFFIX
        ),
        dim_provider=["attending_npi"],
        dim_facility=["bedsize"],
        dim_patient=["admission_type"],
        dim_payer=["payer_name"],
    ).drop(FACT_ID)


def warehouse_publish(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Load, refresh and rebuild the warehouse, summarizing the six catalog views after each run."""
    warehouse, database = (
        Namespace.at(spark, location),
        database or f"claims_{uuid4().hex}",
    )
    base = Delivery.from_folder(spark, source_dir)
    delivery = Delivery.from_folder(spark, source_dir, DELTA_SUFFIX)
    loads = (
        WarehouseLoad(base, warehouse, database=database).run,
        lambda: refresh_warehouse(
            warehouse, delivery, built_from=base, database=database
        ),
        WarehouseLoad(base.together_with(delivery), warehouse, database=database).run,
    )
    summaries = []
    for load_number, load in enumerate(loads, start=1):
        load()
        counts = summarize_published_tables(spark, database).withColumn(
            "load_number", F.lit(load_number)
        )
        summaries.append(materialize(counts))
    columns = "load_number", "table_name", "column_count", "row_count", "distinct_keys"
    return union_all(summaries).select(*columns)


def warehouse_compare(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Report per-table drift between an incremental refresh and a full rebuild of the same data."""
    namespace = Namespace.at(spark, location)
    rebuilt = Namespace(spark, f"{namespace.location}/rebuilt")
    base = Delivery.from_folder(spark, source_dir)
    delivery = Delivery.from_folder(spark, source_dir, DELTA_SUFFIX)
    loads = (
        partial(
            _load_and_refresh,
            spark,
            source_dir,
            f"{namespace.location}/refreshed",
            DELTA_SUFFIX,
        ),
        WarehouseLoad(base.together_with(delivery), rebuilt).run,
    )
    refreshed, _ = run_concurrently(spark, loads)
    return compare_warehouses(refreshed, rebuilt, namespace)


def dashboard_refresh(
    spark: SparkSession,
    source_dir: str,
    location: str | None = None,
    year: int = dashboard.DEFAULT_YEAR,
    payers_by_claims: int = dashboard.TOP_PAYERS_BY_CLAIMS,
    payers_by_paid: int = dashboard.TOP_PAYERS_BY_PAID,
) -> DataFrame:
    """Load the warehouse, publish the six reports to its ``dashboard`` folder and return totals."""
    warehouse = Namespace.at(spark, location)
    WarehouseLoad(Delivery.from_folder(spark, source_dir), warehouse).run()
    results = Namespace(spark, f"{warehouse.location}/dashboard")
    publish_dashboard(warehouse, results, year, payers_by_claims, payers_by_paid)
    return summarize_report_totals(results, REPORT_MEASURES)


def claim_ledger_upsert(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Write the claim ledger, upsert the next delivery, and return each claim's change status."""
    namespace = Namespace.at(spark, location)
    stored_ledger.store_ledger(namespace, Delivery.from_folder(spark, source_dir))
    stored_ledger.upsert_ledger(
        namespace, Delivery.from_folder(spark, source_dir, DELTA_SUFFIX)
    )
    return stored_ledger.read_ledger(namespace)


def facility_default_update(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Write the facility table, fill its nulls with defaults, and return the update counts."""
    namespace = Namespace.at(spark, location)
    table = dimensions.DIM_FACILITY
    facilities = Delivery.from_folder(spark, source_dir).facilities
    namespace.replace(table, dimensions.get_distinct_facilities(facilities))
    return dimension_tables.fill_nulls_with_defaults(
        namespace, table, dimensions.FACILITY_DEFAULTS
    )


def refresh_dim_date(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Append the next delivery's new dates to the date dimension, preserving existing ids."""
    return _store_and_merge(dimensions.DIM_DATE, spark, source_dir, location)


def refresh_dim_facility(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Append the next delivery's new facilities to the facility dimension (SCD type 0)."""
    return _store_and_merge(dimensions.DIM_FACILITY, spark, source_dir, location)


def refresh_dim_patient(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Append the next delivery's new patients to the patient dimension (SCD type 0)."""
    return _store_and_merge(dimensions.DIM_PATIENT, spark, source_dir, location)


def refresh_dim_provider(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert the provider dimension from newer claims in the next delivery (SCD type 1)."""
    return _store_and_merge(dimensions.DIM_PROVIDER, spark, source_dir, location)


def refresh_dim_payer(
    spark: SparkSession, source_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert the payer dimension from newer remittances in the next delivery (SCD type 1)."""
    return _store_and_merge(dimensions.DIM_PAYER, spark, source_dir, location)


def _load_and_refresh(
    spark: SparkSession, source_dir: str, location: str | None, *suffixes: str
) -> Namespace:
    """Run a full load, then merge each delivery as a separate run using only persisted state."""
    warehouse = Namespace.at(spark, location)
    base = Delivery.from_folder(spark, source_dir)
    WarehouseLoad(base, warehouse).run()
    for suffix in suffixes:
        delivery = Delivery.from_folder(spark, source_dir, suffix)
        warehouse = Namespace(spark, warehouse.location)
        refresh_warehouse(warehouse, delivery, built_from=base)
    return warehouse


def _read_facts_with_attributes(
    warehouse: Namespace, **attributes: list[str]
) -> DataFrame:
    facts = warehouse.read(FACT_TABLE)
    for dimension, columns in attributes.items():
        facts = with_dimension_attributes(facts, warehouse.read(dimension), *columns)
    return facts


def _store_and_merge(
    dimension: str, spark: SparkSession, source_dir: str, location: str | None
) -> DataFrame:
    warehouse = Namespace.at(spark, location)
    base = Delivery.from_folder(spark, source_dir)
    delivery = Delivery.from_folder(spark, source_dir, DELTA_SUFFIX)
    dimension_tables.store_dimension(warehouse, dimension, base, refreshable=True)
    with warehouse.transaction():
        dimension_tables.merge_into_dimension(warehouse, dimension, delivery)
    return warehouse.read(dimension)
