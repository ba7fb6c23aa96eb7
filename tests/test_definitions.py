"""Check each query's documented schema, and compare exact queries with their SQL definitions."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from claimhouse.catalog import get_all_queries
from claimhouse.definitions import list_definition_names
from claimhouse.runtime.scratch import materialize
from tests.support import CLUSTER_LIKE_SETTINGS, session_settings

QUERIES = get_all_queries()

DEFINITIONS = {name: name for name in QUERIES if name in list_definition_names()} | {
    "approx_frequent_physicians": "frequent_physicians",
    "stream_stage_charge_lines": "line_totals_by_claim",
    "stream_claim_remittance": "claim_remittance",
    "stream_dim_provider": "dim_provider",
    "stream_dim_patient": "dim_patient",
    "stream_daily_payments": "daily_payments",
    "stream_import_quality": "import_quality",
    "stream_claim_payment_match": "claim_payment_match",
    "stream_charges_by_region": "charges_by_region",
}


def assert_documented_columns(result, query_name):
    docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    columns = re.search(rf"^\| `{query_name}` \| .*? \| (.*?) \|", docs, re.MULTILINE)[
        1
    ]
    assert ", ".join(map(" ".join, result.dtypes)) == columns


@pytest.fixture(scope="module", params=["small_dir", "awkward_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, three_partitions, folder, awkward_dir, request):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    tests = [item for item in request.session.items if "results" in item.fixturenames]
    query_names = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def run_query(name):
        return materialize(QUERIES[name](spark, folder))

    settings = CLUSTER_LIKE_SETTINGS if folder == awkward_dir else {}
    with session_settings(spark, settings), ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize(
    "name", sorted(QUERIES.keys() - {*DEFINITIONS, "approx_claim_coverage"})
)
def test_queries_without_definitions_return_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    result = QUERIES[name](spark, empty_dir)
    assert result.collect() == []
    assert_documented_columns(result, name)


def test_claim_coverage_of_empty_tables_is_zero(spark, empty_dir):
    result = QUERIES["approx_claim_coverage"](spark, empty_dir)
    assert [row[1:] for row in result.collect()] == [(0, 0, 0)] * 3
    assert_documented_columns(result, "approx_claim_coverage")
