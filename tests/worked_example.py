"""Test data for six synthetic claims, small enough to calculate every expected result by hand."""

CLAIMS = [
    (
        1,
        10,
        "A",
        "UA",
        "2022-01-02 09:30",
        "2022-02-01",
        100,
        80,
        "111",
        "211",
        "T1",
        "1",
        "1",
    ),
    (
        2,
        10,
        "A",
        "UA",
        "2022-07-04",
        "2022-08-01",
        200,
        150,
        "N/A",
        "212",
        None,
        "3",
        "1",
    ),
    (3, 20, "B", None, "2021-12-31", None, 300, None, "113", None, "T3", "U", None),
    (4, 20, "C", "UC", "2022-04-01", "2022-05-01", 0, 0, "114", "214", "T4", "3", "2"),
    (5, None, None, None, None, "2022-05-01", 50, 10, None, None, None, None, None),
    (
        6,
        30,
        "D",
        "UD",
        "2022-01-02 18:00",
        "2022-02-01",
        75,
        60,
        "116",
        "216",
        "T6",
        "1",
        "4",
    ),
]

CHARGE_LINES = [
    (1, "1.5", 40),
    (1, "2.5", 60),
    (2, "4", 150),
    (2, "n/a", 50),
    (3, "7", 300),
    (4, "n/a", 0),
    (99, "1", 10),
]

REMITTANCES = [
    (1, "X", "ALPHA OLD", 40, 5, "2022-02-01"),
    (1, "Y", "BETA", 20, 1, "2022-03-01"),
    (2, "X", "ALPHA", 90, None, "2022-09-01"),
    (3, "Z", "BETA", 10, 2, "n/a"),
    (3, "X", "ALPHA OLD", 30, 3, "2022-01-15"),
    (4, None, None, 5, 0, "2022-05-01"),
]

FACILITIES = [
    (10, 200, "ACUTE", "TEACHING", "WEST", "URBAN", "08501"),
    (10, 200, "ACUTE", "TEACHING", "WEST", "URBAN", "08501"),
    (20, None, None, None, None, None, None),
    (20, 0, None, None, None, None, None),
]

TABLES = {
    "claimdetail": CLAIMS,
    "claimchargedetail": CHARGE_LINES,
    "eobdetail": REMITTANCES,
    "facilitydetail": FACILITIES,
}
