"""Test the warehouse load end to end on six claims against hand-calculated results."""

import re
from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from claimhouse import Delivery, Namespace, Rules
from claimhouse.plans.publish import publish_dashboard
from claimhouse.plans.rebuild import CHECKS_KEY, WarehouseLoad
from claimhouse.quality.comparison import compare_warehouses
from claimhouse.quality.queries import load_validation
from claimhouse.quality.validation import describe_failed_checks
from claimhouse.reports import dashboard
from tests.support import assert_same_rows, get_physical_plan, rows_of

UNKNOWN = "unknown"


@pytest.fixture(scope="module")
def warehouse(spark, example_dir, tmp_path_factory):
    namespace = Namespace(spark, tmp_path_factory.mktemp("warehouse"))
    WarehouseLoad(Delivery.from_folder(spark, example_dir), namespace).run()
    return namespace


def test_dim_date_assigns_surrogate_keys_in_date_order(warehouse):
    expected = [
        (1, date(2021, 12, 31), 31, 5, "Friday", 12, "December", 2021, 52, 4),
        (2, date(2022, 1, 2), 2, 0, "Sunday", 1, "January", 2022, 52, 1),
        (3, date(2022, 4, 1), 1, 5, "Friday", 4, "April", 2022, 13, 2),
        (4, date(2022, 7, 4), 4, 1, "Monday", 7, "July", 2022, 27, 3),
    ]
    assert_same_rows(warehouse.read("dim_date"), expected)


def test_dim_provider_and_dim_payer_take_all_columns_from_latest_row(warehouse):
    expected_providers = [
        (10, 0, 212, UNKNOWN),
        (20, 113, 0, "T3"),
        (30, 116, 216, "T6"),
    ]
    assert_same_rows(warehouse.read("dim_provider"), expected_providers)
    assert_same_rows(
        warehouse.read("dim_payer"), [("X", "ALPHA"), ("Y", "BETA"), ("Z", "BETA")]
    )


def test_dim_facility_keeps_duplicates_created_by_filling_nulls(warehouse):
    populated_row = (10, 200, "ACUTE", "TEACHING", "WEST", "URBAN", "08501")
    default_row = (20, 0, UNKNOWN, UNKNOWN, UNKNOWN, UNKNOWN, None)
    assert_same_rows(
        warehouse.read("dim_facility"), [populated_row, default_row, default_row]
    )


def test_dim_patient_has_one_row_per_attribute_combination(warehouse):
    expected = [
        ("A", "UA", 1, 1),
        ("A", "UA", 3, 1),
        ("B", UNKNOWN, 0, 0),
        ("C", "UC", 3, 2),
        ("D", "UD", 1, 4),
        (None, UNKNOWN, 0, 0),
    ]
    assert_same_rows(warehouse.read("dim_patient"), expected)


def test_duplicate_dimension_keys_fan_out_fact_rows(warehouse):
    facts = [
        *[(10, 10, "A", "Y", 2, date(2022, 1, 2), 100, 80, 5, 60, 6)] * 2,
        *[(10, 10, "A", "X", 4, date(2022, 7, 4), 200, 150, 4, 90, 0)] * 2,
        *[(20, 20, "B", "Z", 1, date(2021, 12, 31), 300, None, 7, 40, 5)] * 2,
        *[(20, 20, "C", UNKNOWN, 3, date(2022, 4, 1), 0, 0, None, 5, 0)] * 2,
        (0, 0, UNKNOWN, UNKNOWN, 0, None, 50, 10, None, 0, 0),
        (30, 0, "D", UNKNOWN, 2, date(2022, 1, 2), 75, 60, None, 0, 0),
    ]
    assert_same_rows(
        warehouse.read("fact_claims"), [(n, *row) for n, row in enumerate(facts, 1)]
    )


def test_validation_results_are_saved_in_warehouse_metadata(warehouse):
    assert warehouse.note(CHECKS_KEY) == {
        "duplicate_provider_keys": 0,
        "duplicate_payer_keys": 0,
        "staging_claims": 6,
        "fact_rows": 10,
        "missing_provider": 1,
        "missing_patient": 1,
        "missing_payer": 4,
        "missing_date": 1,
        "source_missing_date": 1,
    }


def test_validation_detects_corrupted_tables(spark, example_dir, warehouse, namespace):
    namespace.replace_all({name: warehouse.read(name) for name in warehouse.tables()})
    namespace.append(
        "dim_payer", warehouse.read("dim_payer").filter("payer_name = 'BETA'")
    )
    namespace.replace(
        "fact_claims", warehouse.read("fact_claims").filter("date_id > 0")
    )
    checks = load_validation(spark, example_dir, namespace.location).first()
    assert (checks.duplicate_payer_keys, checks.fact_rows, checks.missing_date) == (
        2,
        9,
        0,
    )
    assert "2 payer ids occur more than once" in describe_failed_checks(checks.asDict())


def test_reports_return_expected_rows_in_order(warehouse):
    fact_df = warehouse.read("fact_claims")
    payers_df = warehouse.read("dim_payer")
    by_type_df = dashboard.claims_by_admission_type(
        fact_df, warehouse.read("dim_patient")
    )
    by_region_df = dashboard.charges_by_region(fact_df, warehouse.read("dim_facility"))
    assert rows_of(by_region_df) == [("WEST", 600)]
    assert rows_of(by_type_df) == [(3, 6), (1, 5), (0, 2)]
    assert rows_of(dashboard.units_by_quarter(fact_df)) == [(1, 10), (2, None), (3, 8)]
    assert rows_of(dashboard.top_payers_by_claims(fact_df, payers_df)) == [
        ("BETA", 4),
        ("ALPHA", 2),
    ]
    assert rows_of(dashboard.top_payers_by_paid(fact_df, payers_df)) == [
        ("BETA", 200),
        ("ALPHA", 180),
    ]
    assert_same_rows(
        dashboard.paid_vs_charges(fact_df), [(100, 60), (200, 90), (300, 40)] * 2
    )


def test_charges_by_region_sorts_nulls_first_and_breaks_ties_by_name(spark):
    fact_df = spark.sql(
        "VALUES (1, 5.0), (2, 5.0), (3, NULL), (4, 9.0) t(facility_id, totalcharges)"
    )
    regions_df = spark.sql(
        "VALUES (1, 'b'), (2, 'a'), (3, 'c'), (4, 'd') t(dim_facility_id, region)"
    )
    report_df = dashboard.charges_by_region(fact_df, regions_df)
    assert [row.region for row in report_df.collect()] == list("cdab")


def test_republishing_dashboard_overwrites_reports(warehouse, namespace):
    publish_dashboard(warehouse, namespace)
    publish_dashboard(
        warehouse, namespace, year=2021, payers_by_claims=1, payers_by_paid=2
    )
    assert len(namespace.tables()) == 6
    assert rows_of(namespace.read("report_units_by_quarter")) == [(4, 14)]
    assert rows_of(namespace.read("report_top_payers_by_claims")) == [("BETA", 4)]
    assert namespace.read("report_top_payers_by_paid").count() == 2
    assert namespace.read("report_paid_vs_charges").count() == 6


def test_quarterly_report_prunes_partitions_by_year(warehouse, namespace):
    with patch.object(namespace, "replace_all") as mock_replace_all:
        publish_dashboard(warehouse, namespace, year=2021)
    plan = get_physical_plan(
        mock_replace_all.call_args.args[0]["report_units_by_quarter"]
    )
    assert re.search(r"PartitionFilters: \[[^]]*billed_year#\d+ = 2021", plan)


def test_comparison_counts_duplicates_and_ignores_surrogate_keys(
    spark, warehouse, namespace
):
    namespace.replace_all({name: warehouse.read(name) for name in warehouse.tables()})
    namespace.append(
        "dim_facility", warehouse.read("dim_facility").filter("bedsize = 0")
    )
    namespace.replace(
        "dim_payer", warehouse.read("dim_payer").replace("ALPHA", "ALPHA ")
    )
    filtered_fact_df = warehouse.read("fact_claims").filter("fact_claim_id > 1")
    namespace.replace(
        "fact_claims", filtered_fact_df.withColumn("date_id", -F.col("date_id"))
    )

    review_namespace = Namespace.at(spark, None)
    expected = [
        ("dim_date", 4, 0, 0),
        ("dim_provider", 3, 0, 0),
        ("dim_facility", 3, 0, 2),
        ("dim_patient", 6, 0, 0),
        ("dim_payer", 2, 1, 1),
        ("fact_claims", 9, 1, 0),
    ]
    assert_same_rows(
        compare_warehouses(warehouse, namespace, review_namespace), expected
    )
    expected_payer_diff = [("X", "ALPHA", "first", 1), ("X", "ALPHA ", "second", 1)]
    assert_same_rows(
        review_namespace.read("dim_payer_differences"), expected_payer_diff
    )


def test_strict_rules_prevent_fan_out_and_prefer_non_null_timestamps(
    spark, example_dir, namespace
):
    rules = Rules(unique_keys=True, nulls_latest=False)
    checks = WarehouseLoad(
        Delivery.from_folder(spark, example_dir), namespace, rules
    ).run()
    assert checks["fact_rows"] == checks["staging_claims"] == 6
    assert (20, 114, 214, "T4") in rows_of(namespace.read("dim_provider"))
    patients_df = namespace.read("dim_patient")
    assert rows_of(patients_df.filter("dim_patient_id = 'A'")) == [("A", "UA", 1, 1)]
    assert (
        namespace.read("fact_claims").filter("patient_id = 'B'").first().payer_id == "X"
    )


def test_loads_catalog_sources_with_different_types_uppercase_names_and_extra_columns(
    spark, example_dir, warehouse, namespace
):
    string_columns = {"claimid", "bedsize", "billeddate"}
    spark.sql("CREATE DATABASE raw_claims")
    for name, df in Delivery.from_folder(spark, example_dir).tables().items():
        columns = [
            F.col(column)
            .cast("string" if column in string_columns else data_type)
            .alias(column.upper())
            for column, data_type in df.dtypes
        ]
        df.select(*columns, F.lit(1).alias("EXTRA")).write.saveAsTable(
            f"raw_claims.{name}"
        )

    WarehouseLoad(Delivery.from_catalog(spark, "raw_claims"), namespace).run()
    for table in warehouse.tables():
        loaded_df = namespace.read(table)
        expected_df = warehouse.read(table)
        assert loaded_df.columns == expected_df.columns
        assert_same_rows(
            loaded_df.drop("bedsize"), rows_of(expected_df.drop("bedsize"))
        )
    assert_same_rows(
        namespace.read("dim_facility").select("bedsize"), [("200",), ("0",), ("0",)]
    )
