"""Test audit and analytics queries on a few synthetic claims against hand-calculated results.

The input rows produce this claim ledger:

    claim  facility      billed      charge  due  units  payer    paid  adjusted  remittances
    1      10 (West)     2022-01-30  100     70   5      Y        60    10        2
    2      10 (West)     2022-01-31  200     100  1      X        100   20        3
    3      10 (West)     2022-02-02  160     -    -      unknown  0     0         0
    4      20 (West)     2022-02-02  400     300  -      X        0     400       1
    5      30 (unknown)  -           -       -    2      Z        8     0         1
"""

from datetime import date, datetime
from functools import partial
from itertools import product

import pytest

from claimhouse.catalog import get_all_queries
from claimhouse.runtime.scratch import materialize
from claimhouse.runtime.session import run_concurrently
from tests.support import assert_same_rows, write_sources

UNKNOWN = "unknown"
JANUARY, FEBRUARY, MARCH, APRIL = (date(2022, month, 1) for month in (1, 2, 3, 4))
NO_CLINICIANS = (None, None, None)

TABLES = {
    "claimdetail": [
        (
            1,
            10,
            "A",
            "U1",
            "2022-01-30",
            "2022-02-01",
            90,
            70,
            *NO_CLINICIANS,
            "1",
            "1",
        ),
        (
            1,
            10,
            "A",
            "U1",
            "2022-01-30",
            "2022-02-05",
            100,
            70,
            *NO_CLINICIANS,
            "1",
            "1",
        ),
        (
            2,
            10,
            "A",
            "U2",
            "2022-01-31",
            "2022-02-05",
            200,
            100,
            *NO_CLINICIANS,
            "1",
            "2",
        ),
        (
            3,
            10,
            "B",
            "U2",
            "2022-02-02",
            "2022-02-01",
            160,
            None,
            *NO_CLINICIANS,
            "01",
            "1",
        ),
        (
            4,
            20,
            "C",
            "U3",
            "2022-02-02",
            "2025-01-01",
            400,
            300,
            *NO_CLINICIANS,
            "3",
            "1",
        ),
        (5, 30, "", "U3", None, "2022-02-05", None, None, *NO_CLINICIANS, "U", None),
        (None, 10, None, None, None, None, 7, None, *NO_CLINICIANS, None, None),
    ],
    "claimchargedetail": [
        *[(1, "1", 10)] * 2,
        (1, "3", 80),
        (2, "1", 150),
        (2, "n/a", 40),
        (5, "2", -5),
        (99, "1", 6),
        (None, "1", None),
    ],
    "eobdetail": [
        (1, "X", "ALPHA", 40, 10, "2022-01-29"),
        (1, "Y", "BETA", 20, None, "2022-04-01"),
        (2, "X", "ALPHA", 0, 0, "2022-02-01"),
        *[(2, "X", "ALPHA", 50, 10, "2022-02-10")] * 2,
        (4, "X", "ALPHA NEW", 0, 400, "2022-03-01"),
        (5, "Z", "BETA", 8, None, "pending"),
        (99, "Z", "ZETA", 3, None, "2022-03-01"),
        (None, None, None, 2, None, None),
    ],
    "facilitydetail": [
        (10, 100, "Acute", "Teaching", "West", "Urban", "001"),
        (20, 50, "Acute", "Teaching", "West", "Urban", "002"),
        (20, 60, "Acute", "TEACHING ", "West", None, "002"),
    ],
    "claimdetail_delta": [
        (
            3,
            10,
            "B",
            "U2",
            "2022-03-02",
            "2022-04-01",
            160,
            None,
            *NO_CLINICIANS,
            "1",
            "1",
        )
    ],
}


def at(month, day):
    return datetime(2022, month, day)


def expected_cube_rows():
    """Return the expected subtotals for every grouping set of the four base cube cells."""
    cells = {
        (2022, "West", "Y"): (1, 5, 100, 60, 10),
        (2022, "West", "X"): (2, 1, 600, 100, 420),
        (2022, "West", UNKNOWN): (1, 0, 160, 0, 0),
        (None, UNKNOWN, "Z"): (1, 2, 0, 8, 0),
    }
    groups = {}
    for (grouping_id, mask), cell in product(
        enumerate(product((0, 1), repeat=3)), cells
    ):
        key = (
            grouping_id,
            *(None if rolled_up else value for rolled_up, value in zip(mask, cell)),
        )
        groups.setdefault(key, []).append(cells[cell])
    return [(*key, *map(sum, zip(*measures))) for key, measures in groups.items()]


def expected_current_header(row_index, version_count):
    claim = list(TABLES["claimdetail"][row_index])
    claim[4:6] = claim[4] and datetime.fromisoformat(claim[4]), date.fromisoformat(
        claim[5]
    )
    return (*claim, version_count)


EXPECTED = {
    "implausible_dates": [
        (
            1,
            10,
            date(2022, 1, 30),
            date(2022, 2, 5),
            date(2022, 1, 29),
            "answered_before_billing",
        ),
        (3, 10, date(2022, 2, 2), FEBRUARY, None, "billed_after_import"),
        (4, 20, date(2022, 2, 2), date(2025, 1, 1), MARCH, "billed_long_before_import"),
    ],
    "facility_conflicts": [
        (20, "bedsize", 2, "contradiction"),
        (20, "teachingstatus", 2, "formatting"),
        (20, "geographicclassification", 2, "gap"),
    ],
    "stale_payer_names": [("Z", "BETA", "ZETA", at(3, 1))],
    "payer_refusal_recovery": [("X", 2, 1, 100, 9.0)],
    # Join fan-out: facility 20 duplicates claim 4, and patient A duplicates three claim headers.
    "fact_row_reconciliation": [(5, 1, 1, 1, 3, 11)],
    "paid_amount_reconciliation": [(173, 2, 3, 3 * 60 + 100, 448)],
    "charge_line_reconciliation": [
        (2, 200, 2, 190, 10, "mismatch"),
        (3, 160, 0, None, None, "no_lines"),
        (4, 400, 0, None, None, "no_lines"),
        (5, None, 1, -5, None, "missing_amount"),
    ],
    "orphan_details": [
        ("claimchargedetail", 99, 1, 6),
        ("claimchargedetail", None, 1, None),
        ("eobdetail", 99, 1, 3),
        ("eobdetail", None, 1, 2),
    ],
    "repeated_remittances": [(2, "X", "ALPHA", 50, 10, "2022-02-10", 2, 50)],
    "restated_months": [(FEBRUARY, 2, 1, 560, 400, 0, 0)],
    "check_duplicate_keys": [("dim_facility", "20", 2), ("dim_patient", "A", 2)],
    "inspect_payer_ids": [
        ("X", 5, 3, 2),
        ("Y", 1, 1, 1),
        ("Z", 2, 2, 2),
        (None, 1, 0, 0),
    ],
    "dashboard_coverage": [
        ("date", 2, 7, 0, 0),
        ("facility", 1, 0, 2, 800),
        ("patient", 1, 7, 6, 780),
        ("payer", 2, 167, 0, 0),
    ],
    "billed_paid_adjusted_by_month": [
        (JANUARY, 2, 300, 170, 160, 30, 110, 160 / 300),
        (FEBRUARY, 2, 560, 300, 0, 400, 160, 0.0),
        (None, 1, 0, 0, 8, 0, -8, None),
    ],
    "claims_cube": expected_cube_rows(),
    "payment_lag_triangle": [
        (JANUARY, 0, 40, 40),
        (JANUARY, 1, 100, 140),
        (JANUARY, 3, 20, 160),
        (FEBRUARY, 1, 0, 0),
    ],
    "receivables_rollforward": [
        (10, JANUARY, 0, 300, 40, 10, 250),
        (10, FEBRUARY, 250, 160, 100, 20, 290),
        (10, MARCH, 290, 0, 0, 0, 290),
        (10, APRIL, 290, 0, 20, 0, 270),
        (20, FEBRUARY, 0, 400, 0, 0, 400),
        (20, MARCH, 400, 0, 0, 400, 0),
    ],
    "payer_scorecard": [
        ("X", "ALPHA NEW", 2, 600, 100, 420, 1 / 6, 1, 0),
        ("Y", "BETA", 1, 100, 60, 10, 0.6, 0, 1),
        ("Z", "BETA", 1, 0, 8, 0, None, 0, 0),
    ],
    "payer_attribution_gap": [
        ("X", 140, 100, 2, -40),
        ("Y", 20, 60, 1, 40),
        ("Z", 11, 11, 2, 0),
    ],
    "payer_days_to_pay": [("X", 2, 4.5, -1, 10), ("Y", 1, 61.0, 61, 61)],
    "payer_handoffs": [("X", "Y", 1, 1, 20)],
    "daily_utilization": [
        (date(2022, 1, 30), 1, 1, 1),
        (date(2022, 1, 31), 1, 2, 1),
        (date(2022, 2, 1), 0, 2, 1),
        (date(2022, 2, 2), 2, 4, 3),
    ],
    "admission_mix": [
        (1, 1, 2, 260, 2 / 3),
        (1, 2, 1, 200, 1 / 3),
        (3, 1, 1, 400, 1),
        (0, 0, 1, 0, 1),
    ],
    "facility_benchmark": [
        (10, "Acute", "West", 3, 460 / 3, 400, 460 / 3 / 400),
        (20, "Acute", "West", 1, 400, 460 / 3, 400 / (460 / 3)),
    ],
    "patient_cost_deciles": [
        (decile, 1, cost, cost, cost, cost / 860)
        for decile, cost in ((1, 400), (4, 360), (7, 100))
    ],
    "remittance_history": [
        (1, 1, "Y", at(4, 1), 20, 60, 10),
        (1, 2, "X", at(1, 29), 40, 60, 10),
        (2, 1, "X", at(2, 10), 50, 100, 20),
        (2, 2, "X", at(2, 10), 50, 100, 20),
        (2, 3, "X", at(2, 1), 0, 100, 20),
        (4, 1, "X", at(3, 1), 0, 0, 400),
        (5, 1, "Z", None, 8, 8, None),
        (99, 1, "Z", at(3, 1), 3, 3, None),
        (None, 1, None, None, 2, 2, None),
    ],
    "claim_charge_structure": [
        (1, 3, 100, 80, 10, 1),
        (2, 2, 190, 150, 40, 2),
        (99, 1, 6, 6, 6, 1),
    ],
    "comparable_claims": [(3, 10, 160, 2, 200, 100)],
    "current_claims": [
        expected_current_header(1, 2),
        *(expected_current_header(i, 1) for i in range(2, 6)),
    ],
    "paid_vs_charges_density": [(6, 5, 4, 380, 240), (7, 6, 2, 400, 200)],
    "stream_daily_payments": [
        (date(2022, 1, 29), "X", 1, 40, 10),
        (FEBRUARY, "X", 1, 0, 0),
        (date(2022, 2, 10), "X", 2, 100, 20),
        (MARCH, "X", 1, 0, 400),
        (MARCH, "Z", 1, 3, 0),
        (APRIL, "Y", 1, 20, 0),
        (None, "Z", 1, 8, 0),
        (None, None, 1, 2, 0),
    ],
    "patient_identity_clusters": [("A", "A", 2), ("B", "A", 2), ("C", "C", 1)],
    "payer_families": [("X", "X", 1, 140), ("Y", "Y", 2, 31), ("Z", "Y", 2, 31)],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.fixture(scope="module")
def results(spark, folder):
    def run_query(name):
        return materialize(get_all_queries()[name](spark, folder))

    return dict(
        zip(
            EXPECTED,
            run_concurrently(spark, [partial(run_query, name) for name in EXPECTED]),
        )
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_expected_rows(results, name):
    assert_same_rows(results[name], EXPECTED[name])


def test_describe_sources_profiles_charge_line_columns(spark, folder):
    profile_df = get_all_queries()["describe_sources"](spark, folder)
    expected = [
        ("claimid", 1, "bigint", 8, 1, 4),
        ("units", 2, "string", 8, 0, 4),
        ("charges", 3, "decimal(18,2)", 8, 1, 6),
    ]
    assert_same_rows(
        profile_df.filter("table_name = 'claimchargedetail'").drop("table_name"),
        expected,
    )
