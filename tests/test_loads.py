"""Tests for load idempotency, recovery from interruptions and incremental refreshes."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from claimhouse import Delivery, Namespace
from claimhouse.model.dimensions import DIMENSIONS, FACILITY_DEFAULTS
from claimhouse.model.fact import (
    FACT_TABLE,
    FACT_ID,
    build_fact_id_mapping,
    assign_fact_ids,
    build_weighted_facts,
)
from claimhouse.plans import dimension_tables, queries, staging, stored_ledger
from claimhouse.plans.rebuild import WarehouseLoad
from claimhouse.plans.refresh import refresh_warehouse
from claimhouse.quality.control_totals import count_rows_and_keys
from claimhouse.quality.queries import load_validation
from claimhouse.runtime.scratch import scratch_location
from claimhouse.sources.delivery import DELTA_SUFFIX, MissingColumnsError
from tests import worked_example
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    query_reference_rows,
    make_df,
    write_source_file,
    get_physical_plan,
    recording_scans,
    rows_of,
    count_shuffled_rows,
    stopping_after_writing,
    write_sources,
)

pytestmark = pytest.mark.usefixtures("three_partitions")

STAR_SCHEMA_TABLES = sorted([*DIMENSIONS, FACT_TABLE])


def load(spark, folder, location, **options):
    """Run a full load as a new process would, and return the warehouse."""
    warehouse = Namespace(spark, location)
    WarehouseLoad(Delivery.from_folder(spark, folder), warehouse, **options).run()
    return warehouse


def list_staging_folders(spark):
    scratch_root = Path(urlparse(scratch_location(spark, "any")).path).parent
    return set(scratch_root.glob("*/*_staging*"))


def assert_star_schema_matches_sources(folder, warehouse):
    assert warehouse.tables() == STAR_SCHEMA_TABLES
    for table in STAR_SCHEMA_TABLES:
        assert_matches_definition(warehouse.read(table), folder, table)


def test_staging_is_idempotent(spark, awkward_dir, namespace):
    sources = Delivery.from_folder(spark, awkward_dir)
    namespace.replace("eobdetail_staging", make_df(spark, other=[1]))
    staging.stage(sources, namespace)
    staging.stage(sources, namespace)
    for name, staged in staging.read_staged_sources(namespace).tables().items():
        assert staged.dtypes == sources.table(name).dtypes
        assert_same_rows(staged, rows_of(sources.table(name)))


def test_full_load_overwrites_existing_warehouse(
    spark, example_dir, awkward_dir, tmp_path
):
    load(spark, example_dir, tmp_path).replace("leftover", make_df(spark, x=[1]))
    assert_star_schema_matches_sources(awkward_dir, load(spark, awkward_dir, tmp_path))
    assert not list(Path(tmp_path).glob("*_staging*"))


def test_failed_checks_are_logged_and_do_not_stop_the_load(
    spark, example_dir, tmp_path, caplog
):
    assert load(spark, example_dir, tmp_path).tables() == STAR_SCHEMA_TABLES
    assert "6 claims gave 10 fact rows" in caplog.text


def test_missing_columns_fail_load_before_any_write(spark, example_dir, namespace):
    namespace.replace("kept", make_df(spark, x=[1]))
    complete = Delivery.from_folder(spark, example_dir)
    incomplete = Delivery(lambda table: complete.table(table).drop("region", "bedsize"))
    with pytest.raises(
        MissingColumnsError, match="facilitydetail lacks .* bedsize, region"
    ):
        WarehouseLoad(incomplete, namespace).run()
    assert namespace.tables() == ["kept"]


@pytest.mark.parametrize("table", ["eobdetail_staging", "dim_patient", FACT_TABLE])
def test_resumed_load_reuses_completed_tables(spark, awkward_dir, tmp_path, table):
    staged_before = list_staging_folders(spark)
    with stopping_after_writing(table):
        load(spark, awkward_dir, tmp_path)
    interrupted = Namespace(spark, tmp_path)
    assert table not in interrupted
    committed_files = {
        name: interrupted.read(name).inputFiles()
        for name in STAR_SCHEMA_TABLES
        if name in interrupted
    }

    warehouse = load(spark, awkward_dir, tmp_path)
    assert_star_schema_matches_sources(awkward_dir, warehouse)
    assert (
        not list(tmp_path.rglob("*_staging*"))
        and list_staging_folders(spark) == staged_before
    )
    assert {
        name: warehouse.read(name).inputFiles() for name in committed_files
    } == committed_files


def test_interrupted_load_restarts_if_source_file_changed(spark, tmp_path):
    folder = write_sources(tmp_path / "source files", files=2, **worked_example.TABLES)
    with stopping_after_writing("dim_date"):
        load(spark, folder, tmp_path / "warehouse")
    write_source_file(
        folder, "claimdetail", "part-1", [{"claimid": 77, "providerid": 40}]
    )
    assert_star_schema_matches_sources(
        folder, load(spark, folder, tmp_path / "warehouse")
    )


def test_incremental_refreshes_are_cumulative(spark, example_dir, tmp_path):
    warehouse = load(spark, example_dir, tmp_path / "warehouse", refreshable=True)
    with pytest.raises(ValueError, match="files that the warehouse was built from"):
        refresh_warehouse(warehouse, Delivery.from_folder(spark, example_dir))

    header = {
        "claimid": 99,
        "providerid": 40,
        "patient_key": "E",
        "billeddate": "2020-01-01",
    }
    deliveries = [
        {
            "claimdetail": [header],
            "eobdetail": [(99, "X", "ALPHA", 7, 1, "2022-01-01")],
        },
        {
            "eobdetail": [(99, "Y", "BETA", 3, 1, "2021-01-01")],
            "facilitydetail": [{"providerid": 40}, {"providerid": 40, "bedsize": 9}],
        },
    ]
    for index, tables in enumerate(deliveries):
        folder = write_sources(tmp_path / str(index), **tables)
        assert refresh_warehouse(warehouse, Delivery.from_folder(spark, folder))
    facts = warehouse.read(FACT_TABLE).filter("patient_id = 'E'").drop("billed_date")
    assert_same_rows(
        facts, [(n, 40, 40, "E", "X", 5, None, None, 1, 10, 2) for n in (11, 12)]
    )


def test_refresh_requires_refreshable_warehouse(spark, example_dir, namespace):
    with pytest.raises(ValueError, match="refreshable"):
        refresh_warehouse(namespace, Delivery.from_folder(spark, example_dir))


@pytest.mark.parametrize("name", DIMENSIONS)
def test_dimension_merge_is_idempotent(spark, awkward_dir, namespace, name):
    base = Delivery.from_folder(spark, awkward_dir)
    delivery = Delivery.from_folder(spark, awkward_dir, DELTA_SUFFIX)
    dimension_tables.store_dimension(namespace, name, base, refreshable=True)
    dimension_tables.merge_into_dimension(namespace, name, delivery)
    dimension_tables.merge_into_dimension(namespace, name, delivery)
    assert_matches_definition(namespace.read(name), awkward_dir, f"refresh_{name}")


def test_ledger_upsert_applies_exactly_once_across_retries(
    spark, awkward_dir, namespace
):
    stored_ledger.store_ledger(namespace, Delivery.from_folder(spark, awkward_dir))
    delivery = Delivery.from_folder(spark, awkward_dir, DELTA_SUFFIX)
    with stopping_after_writing(stored_ledger.LEDGER_TABLE):
        stored_ledger.upsert_ledger(namespace, delivery)
    unchanged = [
        (*row[:-2], "unchanged")
        for row in query_reference_rows(awkward_dir, "claim_ledger")
    ]
    assert_same_rows(stored_ledger.read_ledger(namespace), unchanged)

    assert stored_ledger.upsert_ledger(namespace, delivery)
    assert not stored_ledger.upsert_ledger(namespace, delivery)
    ledger = stored_ledger.read_ledger(namespace)
    assert_matches_definition(ledger, awkward_dir, "claim_ledger_upsert")


def test_deliveries_are_deduplicated_by_id_not_content(spark, example_dir, namespace):
    sources = Delivery.from_folder(spark, example_dir)
    stored_ledger.store_ledger(namespace, sources)
    for delivery_id in ("spring", "summer", "summer"):
        stored_ledger.upsert_ledger(namespace, sources, delivery_id)
    claim = stored_ledger.read_ledger(namespace).filter("claimid = 1").first()
    assert (claim.paid, claim.total_units, claim.change_type) == (180, 15, "updated")


def test_filling_defaults_is_idempotent(spark, awkward_dir, tmp_path):
    queries.facility_default_update(spark, awkward_dir, str(tmp_path))
    namespace = Namespace(spark, tmp_path)
    rerun = dimension_tables.fill_nulls_with_defaults(
        namespace, "dim_facility", FACILITY_DEFAULTS
    )
    assert {row.rows_updated for row in rerun.collect()} == {0}
    assert_matches_definition(
        namespace.read("dim_facility"), awkward_dir, "dim_facility"
    )


def test_warehouse_without_refresh_state_needs_original_sources(
    spark, example_dir, tmp_path
):
    warehouse = load(
        spark, example_dir, tmp_path / "warehouse", database="published_star"
    )
    late_dir = write_sources(
        tmp_path / "late", eobdetail=[(6, "Y", "BETA", 7, 0, "2022-06-01")]
    )
    delivery, base = (
        Delivery.from_folder(spark, folder) for folder in (late_dir, example_dir)
    )
    for invalid_base in (None, delivery):
        with pytest.raises(ValueError, match="its own sources"):
            refresh_warehouse(warehouse, delivery, built_from=invalid_base)

    paid_sql = "SELECT sum(total_paid_amount) FROM published_star.fact_claims WHERE patient_id = 'D'"
    assert rows_of(spark.sql(paid_sql)) == [(0,)]
    assert refresh_warehouse(
        Namespace(spark, warehouse.location), delivery, built_from=base
    )
    assert rows_of(spark.sql(paid_sql)) == [(7,)]
    load(spark, late_dir, warehouse.location)
    assert rows_of(spark.sql(paid_sql)) == [(None,)]
    assert (
        sorted(table.name for table in spark.catalog.listTables("published_star"))
        == STAR_SCHEMA_TABLES
    )
    assert (
        spark.table("published_star.fact_claims").dtypes
        == warehouse.read(FACT_TABLE).dtypes
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_incremental_merge_does_not_shuffle_unbounded_tables(
    spark, awkward_dir, tmp_path
):
    warehouse = load(spark, awkward_dir, tmp_path / "star", refreshable=True)
    ledger = Namespace(spark, tmp_path / "ledger")
    stored_ledger.store_ledger(ledger, Delivery.from_folder(spark, awkward_dir))
    bounded_tables = ("dim_date", "dim_facility", "dim_provider", "dim_payer")
    unbounded_folders = {
        Path(folder).name
        for namespace in (warehouse, ledger)
        for name in namespace.tables()
        for folder in namespace.folders(name)
        if not name.endswith(bounded_tables)
    }

    delivery = Delivery.from_folder(spark, awkward_dir, DELTA_SUFFIX)
    with recording_scans() as scans:
        refresh_warehouse(warehouse, delivery)
        stored_ledger.upsert_ledger(ledger, delivery)
    assert (
        len(unbounded_folders & {folder for folder, _ in scans})
        == len(unbounded_folders) - 1
    )
    assert not unbounded_folders & {
        folder for folder, is_shuffled in scans if is_shuffled
    }
    assert "Join" not in get_physical_plan(
        warehouse.read(FACT_TABLE)
    ) + get_physical_plan(stored_ledger.read_ledger(ledger))


def test_fact_id_mapping_distinguishes_zero_from_null_provider(spark, tmp_path):
    headers = [
        {"claimid": claim, "providerid": provider, "patient_key": patient}
        for claim in (1, 2, None)
        for provider, patient in zip(
            (None, 0, 7, None, 0, 5, 7), "DCBBAZA", strict=True
        )
    ]
    sources = Delivery.from_folder(spark, write_sources(tmp_path, claimdetail=headers))
    weighted_facts = build_weighted_facts(sources, dates=True)
    mapping = build_fact_id_mapping(weighted_facts)
    assert_same_rows(
        mapping, rows_of(assign_fact_ids(weighted_facts).rows.select(mapping.columns))
    )


def test_fact_ids_are_counted_exactly_without_shuffling_every_id(spark):
    edge_ids = make_df(spark, id=[None, 5, 5, 63, -1, -64, 2**63 - 1, -(2**63)])
    counts = count_rows_and_keys(
        FACT_TABLE, spark.range(6400, numPartitions=4).union(edge_ids).toDF(FACT_ID)
    )
    assert count_shuffled_rows(counts) < 200
    assert rows_of(counts) == [(FACT_TABLE, 6408, 6404)]


def test_validation_detects_broken_fact_build(spark, example_dir, monkeypatch):
    monkeypatch.setattr(
        "claimhouse.operators.numbering.expand", lambda df: df.drop("copies")
    )
    assert load_validation(spark, example_dir).first().fact_rows == 6
