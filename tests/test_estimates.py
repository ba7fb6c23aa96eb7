"""Compare approximate query results with exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from decimal import Decimal
from unittest.mock import patch

import pytest

from claimhouse import Delivery, Namespace
from claimhouse.estimates import queries
from claimhouse.estimates.distinct import estimate_patients_with_subtotals
from claimhouse.estimates.distributions import (
    frequent_physicians,
    estimate_payment_quantiles,
)
from claimhouse.reports.queries import paid_vs_charges_sample
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    query_reference_rows,
    get_physical_plan,
    query_sources,
    rows_of,
    make_source_df,
)


@pytest.fixture(params=["large_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_distinct_patients_roll_up_from_stored_sketches(spark, folder, tmp_path):
    rows = rows_of(queries.approx_distinct_patients(spark, folder, str(tmp_path)))
    exact = {
        row[:2]: row[2]
        for row in query_reference_rows(folder, "exact_distinct_patients")
    }
    assert {row[:2]: row[2] for row in rows} == pytest.approx(exact, rel=0.02, abs=1)
    sketches = Namespace(spark, tmp_path).read("patient_sketches")
    assert sketches.count() == sum(None not in key for key in exact)
    assert_same_rows(estimate_patients_with_subtotals(sketches), rows)


def test_claim_coverage(spark, folder):
    estimates = sorted(rows_of(queries.approx_claim_coverage(spark, folder)))
    exact = sorted(query_reference_rows(folder, "exact_claim_coverage"))
    for (table, row_count, claims, with_header), expected in zip(
        estimates, exact, strict=True
    ):
        assert (table, row_count) == expected[:2]
        assert (claims, with_header) == pytest.approx(expected[2:], rel=0.02)
        assert (
            with_header == claims if table == "claimdetail" else with_header <= claims
        )


def test_claim_coverage_of_empty_tables(spark, empty_dir):
    coverage = queries.approx_claim_coverage(spark, empty_dir)
    assert rows_of(coverage.drop("table_name")) == [(0, 0, 0)] * 3


def test_payment_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    sql = """
        SELECT eobpayerid, list(paidamount ORDER BY paidamount) FROM eobdetail
        WHERE eobpayerid IS NOT NULL AND paidamount > 0 GROUP BY eobpayerid
    """
    paid = dict(query_sources(folder, sql)[1])
    estimates = queries.approx_payment_quantiles(spark, folder).collect()
    assert sorted(row.eobpayerid for row in estimates) == sorted(paid)
    for payer, count, *quantiles in estimates:
        assert count == len(paid[payer])
        for rank, amount in zip((0.5, 0.9, 0.99), quantiles):
            below = bisect_left(paid[payer], amount)
            at_or_below = bisect_right(paid[payer], amount)
            assert below < at_or_below
            assert (
                at_or_below >= (rank - 0.005) * count
                and below <= (rank + 0.005) * count
            )


def test_quantiles_preserve_precision_of_max_amount(spark):
    largest = Decimal("9999999999999999.99")
    remittances = make_source_df(
        spark, "eobdetail", [{"eobpayerid": "X", "paidamount": largest}]
    )
    assert rows_of(estimate_payment_quantiles(remittances)) == [
        ("X", 1, largest, largest, largest)
    ]


def test_finds_all_frequent_physicians_in_long_tailed_data(spark, large_dir):
    result = queries.approx_frequent_physicians(spark, large_dir)
    assert_matches_definition(result, large_dir, "frequent_physicians")


def test_tiny_frequency_threshold_returns_all_physicians(spark, example_dir):
    claims = Delivery.from_folder(spark, example_dir).claims
    assert_same_rows(
        frequent_physicians(claims, 1e-9), [(n, 1) for n in (111, 113, 114, 116)]
    )
    with pytest.raises(ValueError, match="above 0"):
        frequent_physicians(claims, 0)


def test_scatter_sample_avoids_global_sort_and_materialization(spark, small_dir):
    with patch("claimhouse.runtime.scratch.scratch_location") as mock_scratch_location:
        plan = get_physical_plan(paid_vs_charges_sample(spark, small_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    assert not mock_scratch_location.called


def test_scatter_sample_preserves_marginal_distributions(spark, medium_dir):
    points = query_reference_rows(medium_dir, "report_paid_vs_charges")
    sample = rows_of(paid_vs_charges_sample(spark, medium_dir))
    assert len(sample) == 5000 < len(points)
    assert Counter(sample) <= Counter(points)
    for sampled, population in zip(
        map(sorted, zip(*sample)), map(sorted, zip(*points))
    ):
        cdf_diffs = (
            bisect_right(sampled, amount) / 5000
            - bisect_right(population, amount) / len(points)
            for amount in population
        )
        assert max(map(abs, cdf_diffs)) < 0.01


@pytest.mark.usefixtures("like_a_cluster")
def test_scatter_sample_counts_duplicates_in_edge_case_data(spark, awkward_dir):
    points = query_reference_rows(awkward_dir, "report_paid_vs_charges")
    assert_same_rows(
        paid_vs_charges_sample(spark, awkward_dir, size=len(points)), points
    )
    all_but_one = Counter(
        rows_of(paid_vs_charges_sample(spark, awkward_dir, size=len(points) - 1))
    )
    assert all_but_one <= Counter(points) and all_but_one.total() == len(points) - 1
