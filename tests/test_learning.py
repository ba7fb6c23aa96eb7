"""Test models for accuracy on held-out claims, edge case handling and target leakage."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimhouse import Delivery
from claimhouse.learning import admissions, forecast, payments, queries
from claimhouse.learning.features import TRAINING_CUTOFF
from claimhouse.model.ledger import build_ledger_from_sources
from claimhouse.runtime.scratch import materialize
from tests.support import (
    assert_same_rows,
    query_reference_df,
    rows_of,
    make_source_df,
    write_sources,
)


@pytest.fixture(scope="module")
def ledger(spark, medium_dir):
    sources = Delivery.from_folder(spark, medium_dir)
    df = build_ledger_from_sources(
        sources, payments.HEADER_INPUTS, payments=True, facility=True
    )
    return materialize(df)


def split_claims(folder):
    """Split the SQL reference ledger into pre-cutoff claims with remittances and all later ones."""
    claims = query_reference_df(folder, "claim_ledger").set_index("claimid")
    claims = claims[claims.billed_date.notna() & (claims.totalcharges > 0)]
    before_cutoff = claims.billed_date < pd.Timestamp(TRAINING_CUTOFF)
    return (
        claims[before_cutoff & (claims.remittances > 0)],
        claims[~before_cutoff].sort_index(),
    )


def to_pandas_by_claim(df):
    return df.toPandas().set_index("claimid").sort_index()


def test_payment_predictions_beat_flat_rate_baseline(spark, medium_dir):
    training, holdout = split_claims(medium_dir)
    result = to_pandas_by_claim(queries.predict_paid_amount(spark, medium_dir))
    assert result.index.equals(holdout.index)
    known_payments = holdout.paid.where(holdout.remittances > 0)
    assert np.allclose(result.actual_paid.astype(float), known_payments, equal_nan=True)
    baseline = holdout.totalcharges * training.paid.sum() / training.totalcharges.sum()
    actual = result.actual_paid.astype(float)
    assert (result.predicted_paid - actual).abs().mean() < 0.7 * (
        baseline - actual
    ).abs().mean()


def test_unpaid_claims_get_higher_risk_scores(spark, medium_dir):
    _, holdout = split_claims(medium_dir)
    result = to_pandas_by_claim(queries.predict_nonpayment(spark, medium_dir))
    assert result.index.equals(holdout.index)
    labeled = result[holdout.remittances > 0]
    assert result.unpaid.isna().equals(holdout.remittances == 0)
    unpaid = holdout.paid[labeled.index] <= 0
    assert labeled.unpaid.astype(bool).equals(unpaid)
    ranks = labeled.risk.rank()[unpaid]
    assert (ranks.mean() - (len(ranks) + 1) / 2) / (~unpaid).sum() > 0.67
    assert labeled.risk.mean() == pytest.approx(unpaid.mean(), abs=0.02)


@pytest.mark.parametrize(
    "predict", [payments.predict_paid_amount, payments.predict_nonpayment]
)
def test_holdout_labels_do_not_leak_into_predictions(ledger, predict):
    is_holdout = F.col("billed_date") >= TRAINING_CUTOFF
    relabeled = ledger.withColumns(
        {
            name: F.when(is_holdout, 7).otherwise(F.col(name))
            for name in ("paid", "remittances")
        }
    )
    labels = ("actual_paid", "unpaid")
    assert_same_rows(
        predict(relabeled).drop(*labels), rows_of(predict(ledger).drop(*labels))
    )


@pytest.mark.parametrize(
    ("earlier_payments", "amount", "risk"),
    [([], 40, 1 / 2), ([0, 0], 0, 3 / 4), ([25], 25, 1 / 3)],
)
def test_predictions_with_insufficient_data(
    spark, tmp_path, earlier_payments, amount, risk
):
    claims = [
        {
            "claimid": 9,
            "billeddate": "2023-01-01",
            "totalcharges": 100,
            "estamtdue": 40,
        },
        *(
            {"claimid": n, "billeddate": "2022-12-31", "totalcharges": 100}
            for n in range(2)
        ),
    ]
    remittances = [
        {"claimid": n, "paidamount": paid} for n, paid in enumerate(earlier_payments)
    ]
    folder = write_sources(tmp_path, claimdetail=claims, eobdetail=remittances)
    assert_same_rows(queries.predict_paid_amount(spark, folder), [(9, None, amount)])
    assert_same_rows(queries.predict_nonpayment(spark, folder), [(9, None, risk)])
    types = queries.impute_admission_type(spark, folder)
    assert rows_of(types.drop("claimid")) == [(None, None)] * 3


def test_edge_case_claims_all_get_valid_predictions(spark, awkward_dir):
    _, holdout = split_claims(awkward_dir)
    amounts = to_pandas_by_claim(
        queries.predict_paid_amount(spark, awkward_dir)
    ).predicted_paid
    risks = to_pandas_by_claim(queries.predict_nonpayment(spark, awkward_dir)).risk
    assert (
        len(holdout)
        and amounts.index.equals(holdout.index)
        and risks.index.equals(holdout.index)
    )
    assert (
        amounts.between(0, math.inf, inclusive="left").all()
        and risks.between(0, 1).all()
    )
    types = to_pandas_by_claim(
        queries.impute_admission_type(spark, awkward_dir)
    ).predicted_type
    assert len(types) and types.isin([3, 1, -3, 7, 10]).all()
    volumes = (
        queries.forecast_daily_claims(spark, awkward_dir).toPandas().forecast_claims
    )
    assert len(volumes) and volumes.between(0, 1).all()
    scores = queries.claim_anomaly_scores(spark, awkward_dir).toPandas()
    assert len(scores) == len(query_reference_df(awkward_dir, "claim_ledger"))
    assert np.isfinite(scores.score).all()


def test_admission_type_imputation_beats_baseline_without_leakage(spark, medium_dir):
    claims = Delivery.from_folder(spark, medium_dir).claims
    result = to_pandas_by_claim(admissions.impute_admission_type(claims))
    labeled = result.dropna()
    majority_class_share = labeled.actual_type.value_counts(normalize=True).max()
    assert (
        labeled.predicted_type == labeled.actual_type
    ).mean() > majority_class_share + 0.25

    training_label = F.when(
        F.col("billeddate") < TRAINING_CUTOFF, F.col("admissiontype")
    )
    masked_claims = claims.withColumn("admissiontype", training_label)
    masked_result = to_pandas_by_claim(admissions.impute_admission_type(masked_claims))
    assert masked_result.actual_type.isna().all()
    assert masked_result.predicted_type.equals(result.predicted_type)


def test_single_training_class_is_predicted_for_unlabeled_undated_and_holdout_claims(
    spark,
):
    headers = [
        ("2022-01-01", "04"),
        ("2022-01-01", "0"),
        (None, "2"),
        ("2023-01-01", "1.0"),
    ]
    rows = [
        {"claimid": n, "billeddate": d, "admissiontype": t}
        for n, (d, t) in enumerate(headers)
    ]
    result = admissions.impute_admission_type(
        make_source_df(spark, "claimdetail", rows)
    )
    assert_same_rows(result, [(1, None, 4), (2, 2, 4), (3, 1, 4)])


def test_imputation_learns_all_high_cardinality_admission_types(spark):
    def make_header(claim_id, billed_date):
        label = 1 + claim_id % 120
        values = {"admissiontype": label, "attendingphysiciantaxonomy": f"T{label}"}
        return {"claimid": claim_id, "billeddate": billed_date, **values}

    rows = [
        make_header(n, "2022-01-01" if n < 460 else "2023-06-01") for n in range(580)
    ]
    result = admissions.impute_admission_type(
        make_source_df(spark, "claimdetail", rows)
    )
    assert_same_rows(
        result.drop("claimid"), [(label, label) for label in range(1, 121)]
    )


@pytest.mark.parametrize("absurd", [[], [(1, 900_000, 2), (100, 50, 5_000_000)]])
def test_predicts_triple_the_charge_with_or_without_outliers(spark, tmp_path, absurd):
    amounts = [(100, 50 + n % 40, 300) for n in range(200)] + absurd
    claims = [
        {
            "claimid": n,
            "billeddate": "2022-05-01",
            "totalcharges": charge,
            "estamtdue": due,
        }
        for n, (charge, due, _) in enumerate(amounts)
    ]
    claims.append(
        {
            "claimid": -1,
            "billeddate": "2023-05-01",
            "totalcharges": 100,
            "estamtdue": 60,
        }
    )
    remittances = [
        {"claimid": n, "paidamount": paid} for n, (_, _, paid) in enumerate(amounts)
    ]
    folder = write_sources(tmp_path, claimdetail=claims, eobdetail=remittances)
    (result,) = queries.predict_paid_amount(spark, folder).collect()
    assert result.predicted_paid == pytest.approx(300, rel=0.01)


def test_segments_explain_most_facility_variance(spark, medium_dir):
    result = queries.facility_segments(spark, medium_dir).toPandas()
    result = result.set_index("providerid").sort_index()
    claims = query_reference_df(medium_dir, "claim_ledger").query("totalcharges > 0")
    measures = {"claimid": "size", "totalcharges": "sum", "paid": "sum"}
    totals = claims.groupby("providerid").agg(measures)
    size, charges, paid = totals[totals.claimid >= 5].to_numpy(dtype=float).T
    assert np.allclose(
        result.drop(columns="segment"), np.c_[size, charges / size, paid / charges]
    )

    features = pd.DataFrame(np.c_[np.log(size), np.log(charges / size), paid / charges])
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(result.segment.to_numpy()).transform("mean")
    assert set(result.segment) == set(range(5))
    assert ((features - centroids) ** 2).to_numpy().mean() < 0.45


def test_each_facility_gets_own_segment_when_fewer_facilities_than_segments(
    spark, awkward_dir
):
    charged_claims = query_reference_df(awkward_dir, "claim_ledger").query(
        "totalcharges > 0"
    )
    claim_counts = charged_claims.providerid.value_counts()
    result = (
        queries.facility_segments(spark, awkward_dir).toPandas().set_index("providerid")
    )
    assert result.claims.to_dict() == claim_counts[claim_counts >= 5].to_dict()
    assert sorted(result.segment) == [0, 1, 2, 3]


def test_identical_facilities_share_a_segment(spark, tmp_path):
    claims = [
        {"claimid": n, "providerid": n // 5, "totalcharges": 10} for n in range(17)
    ]
    result = queries.facility_segments(
        spark, write_sources(tmp_path, claimdetail=claims)
    )
    assert_same_rows(result, [(provider, 5, 10.0, 0.0, 0) for provider in range(3)])


def test_forecast_beats_mean_baseline_without_leakage(ledger, medium_dir):
    result = forecast.forecast_daily_claims(ledger)
    daily = result.toPandas().astype({"billed_date": "datetime64[us]"})
    claims = query_reference_df(medium_dir, "claim_ledger")
    history = claims[claims.billed_date.between("2020-01-01", "2023-06-30")]
    assert len(daily) == 92 * history.region.nunique()
    counts = claims.groupby(["region", "billed_date"]).size()
    region_days = zip(daily.region, daily.billed_date)
    assert list(daily.actual_claims) == [counts.get(key, 0) for key in region_days]
    mean = daily.region.map(history.region.value_counts() / 1277)
    errors = [
        ((pred - daily.actual_claims) ** 2).sum()
        for pred in (daily.forecast_claims, mean)
    ]
    assert errors[0] < 0.9 * errors[1]

    truncated_ledger = ledger.where(F.col("billed_date") <= forecast.TRAINING_END)
    truncated_result = forecast.forecast_daily_claims(truncated_ledger)
    assert_same_rows(
        truncated_result.drop("actual_claims"), rows_of(result.drop("actual_claims"))
    )


def test_forecast_captures_weekly_seasonality(spark, tmp_path):
    start = date(2022, 1, 3)
    days = [
        start + timedelta(days=n)
        for n in range(70)
        for _ in range(100 if n % 7 < 5 else 20)
    ]
    claims = [{"claimid": n, "billeddate": day} for n, day in enumerate(days)]
    folder = write_sources(tmp_path, claimdetail=claims)
    end = start + timedelta(days=62)
    result = queries.forecast_daily_claims(
        spark, folder, start, end, horizon=7
    ).collect()
    assert len(result) == 7
    assert all(
        math.isclose(r.forecast_claims, r.actual_claims, rel_tol=0.12) for r in result
    )


def test_injected_anomalies_rank_highest_with_expected_reasons(spark, tmp_path):
    rng = np.random.default_rng(5)

    def make_claim(provider, charge, units=10, paid_share=0.4):
        noise = rng.uniform(0.85, 1.15, size=4)
        charge = round(charge * noise[0])
        paid_and_adjusted = (charge * noise[2:] * (paid_share, 0.5)).round()
        return provider, charge, round(units * noise[1]), *paid_and_adjusted

    # A typical charge for one hospital type is an outlier for the other.
    anomalies = [
        make_claim(1, 50_000, units=500),
        make_claim(1, 500, paid_share=3),
        make_claim(2, 50_000, paid_share=-1),
    ]
    claims = (
        anomalies
        + [make_claim(1, 500) for _ in range(60)]
        + [make_claim(2, 50_000) for _ in range(60)]
    )
    folder = write_sources(
        tmp_path,
        claimdetail=[
            {"claimid": n, "providerid": c[0], "totalcharges": c[1]}
            for n, c in enumerate(claims)
        ],
        claimchargedetail=[(n, c[2], c[1]) for n, c in enumerate(claims)],
        eobdetail=[(n, "X", None, *c[3:], None) for n, c in enumerate(claims)],
        facilitydetail=[{"providerid": n, "hospitaltype": f"Type {n}"} for n in (1, 2)],
    )
    ranked = sorted(queries.claim_anomaly_scores(spark, folder).collect())
    assert [row.review_rank for row in ranked] == list(range(1, len(claims) + 1))
    reasons = {row.claimid: row.reason for row in ranked[:3]}
    assert reasons.pop(0) in ("high_charges", "high_units")
    assert reasons == {1: "high_paid_share", 2: "low_paid_share"}
    assert ranked[2].score > 3 * ranked[3].score


def test_large_payments_without_charges_outrank_routine_denials(spark, tmp_path):
    charges = np.random.default_rng(6).lognormal(7, 0.5, 200).round()
    claims = [(None, 9900, 38_900), (0, 9000, 0)]
    claims += [
        (c, 0, 0) if n % 8 == 0 else (c, c // 3, c // 2) for n, c in enumerate(charges)
    ]
    folder = write_sources(
        tmp_path,
        claimdetail=[
            {"claimid": n, "totalcharges": claim[0]} for n, claim in enumerate(claims)
        ],
        eobdetail=[(n, "X", None, *claim[1:], None) for n, claim in enumerate(claims)],
    )
    ranked = sorted(queries.claim_anomaly_scores(spark, folder).collect())
    assert {row.claimid for row in ranked[:2]} == {0, 1}
    denials = [row for row in ranked if row.paid == 0]
    assert all(-2 < row.paid_z < -1 and row.paid_share_z is None for row in denials)
