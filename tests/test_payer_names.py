"""Test payer name resolution. The insurers and their misspellings are synthetic."""

import pytest

from claimhouse.identity import queries
from claimhouse.identity.names import rank_insurers, resolve_payer_names
from tests.support import query_sources, rows_of, make_source_df

NORVALE = "NORVALE LIFE & HEALTH"
TORVALE = "TORVALE LIFE & HEALTH"
ZUMA = "ZÜMA WORKERS' FUND"

# (payer ID, raw name, remittance count, expected insurer, expected variation)
SPELLINGS = [
    ("N", NORVALE, 400, NORVALE, "none"),
    ("N", "Norvale  Life and Health ", 9, NORVALE, "formatting"),
    ("N", "NORVLE LIFE & HEALTH", 5, NORVALE, "misspelt"),
    ("N", "NROVALE LIFE & HEALTH", 1, NORVALE, "misspelt"),
    ("N", "NORVALE LIF", 4, NORVALE, "shortened"),
    ("N", NORVALE + " - SEE NOTE" + " AND RESEND" * 180, 2, NORVALE, "annotated"),
    ("N", "NORVAL LIFE & HEALTH (PO BOX 7)", 1, NORVALE, "annotated"),
    (None, "NORVALE LIFE & HEALHT", 1, NORVALE, "misspelt"),
    ("T", TORVALE, 6, TORVALE, "none"),
    ("T", "ORVALE LIFE & HEALTH", 1, TORVALE, "misspelt"),
    ("R", "RENAMED MUTUAL", 50, "RENAMED MUTUAL", "none"),
    ("R", "KORVALE LIFE & HEALTH", 40, "KORVALE LIFE & HEALTH", "none"),
    ("Z", ZUMA, 30, ZUMA, "none"),
    ("Z2", "Zuma Workers Fund", 20, ZUMA, "formatting"),
    ("Z", "QUILL GROUP", 25, "QUILL GROUP", "none"),
    ("Q", "QUILL GROUP - NORTH", 4, "QUILL GROUP - NORTH", "none"),
    ("L", "UNION LOCAL 12", 9, "UNION LOCAL 12", "none"),
    ("L", "UNION LOCAL 13", 1, "UNION LOCAL 13", "none"),
    ("S", "QHP", 9, "QHP", "none"),
    ("S", "QHQ", 1, "QHQ", "none"),
    ("N", None, 3, "unknown", "missing"),
    ("N", "", 1, "unknown", "missing"),
    ("T", "Unknown", 1, "unknown", "missing"),
]


def test_merges_name_variants_but_not_similarly_named_insurers(spark):
    rows = [
        {"eobpayerid": payer_id, "eobpayername": name, "paidamount": 1}
        for payer_id, name, count, _, _ in SPELLINGS
        for _ in range(count)
    ]
    resolved_df = resolve_payer_names(make_source_df(spark, "eobdetail", rows))
    assert {row[0]: row[1:] for row in resolved_df.collect()} == {
        name: (insurer, variation, count, count)
        for _, name, count, insurer, variation in SPELLINGS
    }
    expected_ranking = [
        (NORVALE, 8, 423, 423),
        ("RENAMED MUTUAL", 1, 50, 50),
        (ZUMA, 2, 50, 50),
    ]
    assert rows_of(rank_insurers(resolved_df, 3)) == expected_ranking


@pytest.mark.usefixtures("like_a_cluster")
def test_ranking_on_edge_case_data_merges_only_capitalization_variants(
    spark, awkward_dir
):
    sql = """
        SELECT mode(eobpayername), count(DISTINCT eobpayername), count(*), sum(paidamount) AS paid
        FROM eobdetail WHERE eobpayername NOT IN ('', 'unknown')
        GROUP BY upper(eobpayername) ORDER BY paid DESC
    """
    ranking_df = queries.top_insurers_by_paid(spark, awkward_dir)
    assert rows_of(ranking_df) == query_sources(awkward_dir, sql)[1]


def test_resolution_preserves_payment_totals_and_merges_variants_per_payer(
    spark, large_dir
):
    resolved_rows = queries.payer_name_resolution(spark, large_dir).collect()
    _, source_totals = query_sources(
        large_dir,
        "SELECT eobpayerid, eobpayername, count(*), sum(paidamount) FROM eobdetail GROUP BY ALL",
    )
    assert sum(row.remittances for row in resolved_rows) == sum(
        row[2] for row in source_totals
    )
    assert sum(row.paid for row in resolved_rows) == sum(
        row[3] or 0 for row in source_totals
    )

    insurer_by_name = {row.eobpayername: row.insurer_name for row in resolved_rows}
    assert len(insurer_by_name) == len(resolved_rows)
    insurers_by_payer, top_names = {}, {}
    for payer_id, name, _, _ in sorted(source_totals, key=lambda row: row[2]):
        if payer_id and insurer_by_name[name] != "unknown":
            insurers_by_payer.setdefault(payer_id, set()).add(insurer_by_name[name])
            top_names[payer_id] = name
    # A payer may have been renamed once, but payers' distinct most frequent names must not merge.
    assert max(map(len, insurers_by_payer.values())) <= 2
    assert len({insurer_by_name[name] for name in top_names.values()}) == len(
        set(top_names.values())
    )
