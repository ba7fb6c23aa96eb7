"""Test query parameters, limits and side outputs that the SQL definitions do not cover."""

from collections import Counter
from datetime import date

from claimhouse import Delivery, Namespace
from claimhouse.analytics import queries as analytics
from claimhouse.quality import queries as quality
from claimhouse.reports.queries import report_units_by_quarter
from tests import worked_example
from tests.support import assert_same_rows, rows_of, write_sources


def test_preview_returns_complete_source_rows(spark, awkward_dir, example_dir):
    preview_counts = Counter(rows_of(quality.preview_claims(spark, awkward_dir)))
    assert preview_counts.total() == 10
    assert preview_counts <= Counter(
        rows_of(Delivery.from_folder(spark, awkward_dir).claims)
    )
    assert quality.preview_claims(spark, example_dir, limit=50).count() == 6


def test_rows_with_unparseable_values_are_saved_in_full_for_review(
    spark, example_dir, tmp_path
):
    quality.unreadable_values(spark, example_dir, str(tmp_path))
    review_namespace = Namespace(spark, tmp_path)
    lines_df = review_namespace.read("claimchargedetail_unreadable").drop("unreadable")
    assert_same_rows(
        lines_df, [line for line in worked_example.CHARGE_LINES if line[1] == "n/a"]
    )
    errors_df = review_namespace.read("claimdetail_unreadable").selectExpr(
        "claimid", "inline(unreadable)"
    )
    assert_same_rows(
        errors_df, [(2, "attendingphysiciannpi", "N/A"), (3, "admissiontype", "U")]
    )


def test_day_thresholds_are_inclusive(spark, tmp_path):
    base_claim = {
        "providerid": 1,
        "patient_key": "P",
        "uniquepatient_key": "U",
        "totalcharges": 5,
    }
    timestamps = ["2022-01-01 00:00", "2022-01-04 23:00", "2022-01-08 01:00"]
    claims = [
        {"claimid": n, "billeddate": ts, **base_claim}
        for n, ts in enumerate(timestamps)
    ]
    source_dir = write_sources(tmp_path, claimdetail=claims)
    assert rows_of(quality.duplicate_billing(spark, source_dir, within_days=3)) == [
        (1, 0, 3, 5)
    ]
    episodes_df = analytics.patient_episodes(spark, source_dir, gap_days=3)
    assert_same_rows(episodes_df.select("episode", "claims"), [(1, 2), (2, 1)])
    aging_df = analytics.receivables_aging(
        spark, source_dir, report_date=date(2022, 2, 3)
    )
    assert_same_rows(aging_df, [(1, "0-30", 2, 10), (1, "31-60", 1, 5)])


def test_outliers_must_strictly_exceed_iqr_upper_bound(spark, tmp_path):
    charges = ["10", "10", "10", "20", "20", "20", "35", "35.01"]
    claims = [
        {"claimid": n, "providerid": 1, "totalcharges": c}
        for n, c in enumerate(charges)
    ]
    outliers_df = analytics.charge_outliers(
        spark, write_sources(tmp_path, claimdetail=claims), 1.5
    )
    assert rows_of(outliers_df.select("claimid", "q1", "q3")) == [(7, 10, 20)]


def test_large_unit_sums_are_exact_or_null_on_overflow(spark, tmp_path):
    days_and_units = [("2022-01-01", 2**63 - 1)] * 2 + [("2022-01-01", 1 - 2**63)]
    days_and_units += [("2022-04-01", 2**62)] * 2
    source_dir = write_sources(
        tmp_path,
        claimdetail=[
            {"claimid": n, "billeddate": d} for n, (d, _) in enumerate(days_and_units)
        ],
        claimchargedetail=[
            (n, units, 1) for n, (_, units) in enumerate(days_and_units)
        ],
    )
    expected = [(1, 2**63 - 1), (2, None)]
    assert rows_of(report_units_by_quarter(spark, source_dir)) == expected
    trend_df = analytics.quarterly_units_trend(spark, source_dir)
    assert_same_rows(trend_df.select("quarter", "units"), expected)


def test_rankings_respect_limit(spark, awkward_dir):
    top_claims_df = analytics.top_claims_per_facility(spark, awkward_dir, limit=2)
    top_payers_df = analytics.payer_mix_by_region(spark, awkward_dir, limit=1)
    assert {row.charge_rank for row in top_claims_df.collect()} == {1, 2}
    assert {row.payer_rank for row in top_payers_df.collect()} == {1}
