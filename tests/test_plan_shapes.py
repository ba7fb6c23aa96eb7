"""Test the physical plan properties that the jobs rely on at scale."""

import re
from functools import partial
from unittest.mock import patch

import pytest

from claimhouse.analytics import queries as analytics
from claimhouse.catalog import get_package_queries
from claimhouse.model import queries as model
from claimhouse.operators.skew import hint_hash_join_if_small
from claimhouse.reports import queries as reports
from claimhouse.runtime.session import run_concurrently
from claimhouse.sources.layout import TableLayout

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_ledger_shuffles_each_source_once_after_partial_aggregation(
    spark, small_dir, plan_of
):
    plan = plan_of(model.claim_ledger(spark, small_dir))
    assert plan.count("hashpartitioning(claimid") == 3
    assert all(f"partial_{name}" in plan for name in ("max", "sum"))
    assert "Window" not in plan


def test_analytics_query_prunes_unused_columns(spark, small_dir, plan_of):
    plan = plan_of(analytics.billed_paid_adjusted_by_month(spark, small_dir))
    read_schemas = " ".join(re.findall("ReadSchema: .*", plan))
    assert "paidamount" in read_schemas
    assert not re.search("taxonomy|npi|eobpayer|lastmodifieddate|units", read_schemas)


def test_report_year_filter_is_pushed_down_despite_salting(spark, awkward_dir, plan_of):
    plan = plan_of(reports.report_units_by_quarter(spark, awkward_dir, year=2021))
    assert "_salt" in plan
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(billeddate,2021-01-01", plan
    )


def test_top_claims_apply_group_limit_before_shuffle(
    spark, small_dir, plan_of, monkeypatch
):
    monkeypatch.setattr("claimhouse.analytics.facilities.materialize", lambda df: df)
    plan = plan_of(analytics.top_claims_per_facility(spark, small_dir))
    assert "row_number(), 10, Partial" in plan


def test_top_payers_avoid_global_sort(spark, small_dir, plan_of):
    plan = plan_of(reports.report_top_payers_by_paid(spark, small_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_partitioned_table_layout_avoids_shuffle(spark, plan_of):
    assert "Exchange" not in plan_of(
        TableLayout({"odd": "int(id % 2)"}).arrange(spark.range(9))
    )


@pytest.mark.parametrize(
    ("size", "join"), [(10**3, "ShuffledHashJoin"), (10**9, "SortMergeJoin")]
)
def test_hash_join_is_used_only_when_lookup_table_fits_in_task_memory(
    spark, plan_of, size, join
):
    lookup_df = hint_hash_join_if_small(spark.range(size))
    assert join in plan_of(spark.range(10**9).join(lookup_df, "id", "left"))


def test_dashboard_coverage_materializes_no_intermediate_tables(spark, small_dir):
    with patch("pyspark.sql.DataFrameWriter.parquet", side_effect=AssertionError):
        assert len(reports.dashboard_coverage(spark, small_dir).collect()) == 4


@pytest.mark.parametrize("package", ["reports", "quality", "analytics", "estimates"])
def test_plans_avoid_python_udfs_and_cartesian_joins(
    spark, example_dir, plan_of, package
):
    queries = get_package_queries(package)
    results = run_concurrently(
        spark, [partial(q, spark, example_dir) for q in queries.values()]
    )
    for name, df in zip(queries, results):
        slow_operators = re.findall(
            "EvalPython|InPandas|InArrow|Cartesian|NestedLoop", plan_of(df)
        )
        assert not slow_operators, name
