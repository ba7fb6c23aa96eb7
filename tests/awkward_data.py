"""Synthetic source tables covering the edge cases the rules allow; the malformed text is deliberate.

Low-cardinality values produce many ties and duplicate keys. Every column has nulls, whole rows are
duplicated, real keys collide with the defaults, and a third of the rows use each list's first value.
"""

import random

NUMBERS = [
    "3",
    "03",
    "3.0",
    " 1 ",
    "2.5",
    "-2.5",
    "+7",
    "1e1",
    "0",
    "",
    "U",
    "1,200",
    "9" * 20,
]
AMOUNTS = [
    "100.00",
    "0.30",
    "0.00",
    "-40.00",
    "90.00",
    "110.00",
    "1023.99",
    "1024.00",
    "950000.00",
]
DAYS = [
    "2021-12-31",
    "2022-01-02",
    "2022-01-09",
    "2022-02-01",
    "2022-03-04",
    "2022-04-02",
]
LATER_DAYS = ["2023-02-01", "2023-07-04", "2023-10-02", "2023-12-01", "2024-02-29"]
TIMES = [
    "2022-04-02 10:15:00",
    " 2022-04-02T10:15:00-05:00",
    "2022-04-02T10:15:00.250Z",
    "2022-03-13 02:30",
    *DAYS,
    "2023-07-04 23:59:59",
]
BAD_TIMES = ["", "pending", "2022", "2022-02-30", "0000-00-00 00:00:00", "2022-04-02Z"]
PATIENTS = ["P1", "p1", "P1 ", "", "unknown", *(f"P{n}" for n in range(2, 25))]
TOKENS = ["U1", "", "unknown", *(f"U{n}" for n in range(2, 40))]
# The last two sort differently by code point and by UTF-16 code unit.
PAYERS = ["X", "x", "01", "1", "", "unknown", "Ａ", "\U0001d400"]
NAMES = ["ALPHA CARE", "Alpha Care", "BÊTA PLAN", "GAMMA", "", "unknown"]


def tables(seed=7):
    rng = random.Random(seed)

    def make_rows(count, *columns):
        rows = [
            tuple(_draw_skewed_value(rng, values) for values in columns)
            for _ in range(count)
        ]
        return rows + rng.choices(rows, k=count // 8)

    def make_claims(count, ids, providers, patients, days):
        times = days + [f"{day} 17:09" for day in days]
        leading_columns = (
            ids,
            providers,
            patients,
            TOKENS,
            times,
            days[1:4],
            AMOUNTS,
            AMOUNTS,
        )
        return make_rows(
            count,
            *leading_columns,
            NUMBERS,
            NUMBERS,
            ["T1", "t1", ""],
            NUMBERS,
            ["1", "D"],
        )

    def make_remittances(count, ids, payers):
        return make_rows(
            count, ids, payers, NAMES, AMOUNTS, AMOUNTS, TIMES * 4 + BAD_TIMES
        )

    def make_facilities(count, providers):
        labels = (
            ["Acute", "ACUTE"],
            ["Teaching"],
            ["West", "East", "unknown", "Unknown"],
        )
        return make_rows(
            count, providers, [0, 120], *labels, ["Urban"], ["007", "08501"]
        )

    ids = [9_000_000_001, *range(1, 120)]
    delta_ids = [9_000_000_001, *range(100, 150)]
    return {
        "claimdetail": make_claims(
            220, ids, [7, 0, 1, 2, 3, 4, 2**33], PATIENTS, DAYS + LATER_DAYS[:4]
        ),
        "claimchargedetail": make_rows(400, [*ids, 130, 140, 999], NUMBERS, AMOUNTS),
        "eobdetail": make_remittances(260, [*ids, 130, 141, 999], PAYERS),
        "facilitydetail": make_facilities(12, [7, 0, 1, 2, 8]),
        "claimdetail_delta": make_claims(
            60,
            delta_ids,
            [3, 7, 5, 0],
            ["N1", "N2", "P1", "P2"],
            ["2020-05-05", *LATER_DAYS],
        ),
        "claimchargedetail_delta": make_rows(80, [*delta_ids, 5, 6], NUMBERS, AMOUNTS),
        "eobdetail_delta": make_remittances(70, [*delta_ids, 7, 8], ["NEW", *PAYERS]),
        "facilitydetail_delta": make_facilities(12, [3, 4, 5, 7]),
        "claimdetail_delta2": make_claims(
            40,
            delta_ids,
            [6, 3, 2**33],
            ["N3", "N1", "P1"],
            ["2019-01-01", "2020-05-05", *DAYS],
        ),
        "claimchargedetail_delta2": make_rows(40, [*delta_ids, 9], NUMBERS, AMOUNTS),
        "eobdetail_delta2": make_remittances(
            40, [*delta_ids, 10], ["NEWER", "NEW", *PAYERS]
        ),
        "facilitydetail_delta2": make_facilities(8, [2**33, 3, 7]),
    }


def _draw_skewed_value(rng, values):
    draw = rng.random()
    if draw < 0.08:
        return None
    return values[0] if draw > 2 / 3 else rng.choice(values)
