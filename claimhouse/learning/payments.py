"""Payment prediction for newly billed claims, trained on remittances for earlier claims.

Both models use only claim header and hospital features, never the claim's own remittances. The
input is a ledger with the ``HEADER_INPUTS``, payments and facility labels.
"""

from __future__ import annotations

from collections import Counter
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimhouse.functions.defaults import or_zero
from claimhouse.functions.money import safe_divide
from claimhouse.functions.parsing import whole_number
from claimhouse.learning.features import (
    LABEL,
    TRAINING_CUTOFF,
    WEIGHT,
    FeatureSet,
    charge_level,
    normalize_label,
)
from claimhouse.model.ledger import LEDGER_HEADER_COLUMNS
from claimhouse.runtime.scratch import materialize

HEADER_INPUTS = (*LEDGER_HEADER_COLUMNS, "attendingphysiciannpi", "admissiontype")

# The loss is quadratic for paid-ratio residuals up to this threshold, and linear beyond it.
_HUBER_DELTA = 0.03
_IRLS_ITERATIONS = 3

# Ridge penalties on the total loss, which shrink the coefficients of categories with few claims.
_AMOUNT_PENALTY = 0.1
_RISK_PENALTY = 5.0

_AMOUNT_FEATURES = FeatureSet(
    numbers=("expected_share", "no_estimate", "no_physician", "charge_level"),
    categories=("hospitaltype_without_estimate",),
    slots=256,
)
_RISK_FEATURES = FeatureSet(
    numbers=("no_physician", "charge_level"),
    categories=("admission_type", "hospitaltype"),
    slots=2048,
)


def predict_paid_amount(ledger: DataFrame, cutoff: date = TRAINING_CUTOFF) -> DataFrame:
    """Return ``predicted_paid`` and ``actual_paid`` for each claim billed on or after ``cutoff``.

    A linear model predicts the paid share of the charge, mainly from the hospital's expected share.
    Huber loss keeps denials and incorrect amounts from skewing the estimate of a typical payment.
    Values are not clipped, except that predictions are floored at 0. Falls back to the hospital's
    estimate when there is no training data.
    """
    train_df, test_df = _train_test_split(ledger, cutoff)
    examples = _AMOUNT_FEATURES.examples(train_df, _share_of_charge("paid"))
    total_weight, min_label, max_label = examples.agg(
        F.sum(WEIGHT), F.min(LABEL), F.max(LABEL)
    ).first()
    if min_label == max_label:
        scored_df = test_df.withColumn(
            "prediction",
            F.lit(min_label) if total_weight else or_zero("expected_share"),
        )
    else:
        scored_df = _fit_huber_regression(examples, total_weight).transform(
            _AMOUNT_FEATURES.add(test_df)
        )
    return scored_df.select(
        "claimid",
        F.col("paid").alias("actual_paid"),
        (F.greatest("prediction", F.lit(0.0)) * F.col("totalcharges")).alias(
            "predicted_paid"
        ),
    )


def predict_nonpayment(ledger: DataFrame, cutoff: date = TRAINING_CUTOFF) -> DataFrame:
    """Predict the ``risk`` that each claim billed on or after ``cutoff`` is adjudicated unpaid.

    Uses logistic regression. If the training data has fewer than two classes, every claim gets the
    Laplace-smoothed base rate.
    """
    train_df, test_df = _train_test_split(ledger, cutoff)
    is_unpaid = F.col("paid") <= 0
    examples = _RISK_FEATURES.examples(train_df, is_unpaid)
    class_counts = Counter(dict(examples.groupBy(LABEL).sum(WEIGHT).collect()))
    if len(class_counts) < 2:
        scored_df = test_df
        risk = F.lit((class_counts[1] + 1) / (class_counts.total() + 2))
    else:
        regression = LogisticRegression(
            weightCol=WEIGHT,
            regParam=_RISK_PENALTY / class_counts.total(),
            standardization=False,
        )
        scored_df = regression.fit(examples).transform(_RISK_FEATURES.add(test_df))
        risk = vector_to_array("probability")[1]
    return scored_df.select("claimid", is_unpaid.alias("unpaid"), risk.alias("risk"))


def _fit_huber_regression(
    examples: DataFrame, total_weight: int
) -> LinearRegressionModel:
    """Minimize the Huber loss with iteratively reweighted least squares (IRLS).

    Claims whose estimate exceeds their charge are down-weighted so that a single high-leverage
    outlier cannot dominate the slope. The initial fit also down-weights payments above the charge.
    """
    regression = LinearRegression(
        weightCol=WEIGHT, regParam=_AMOUNT_PENALTY / total_weight
    )
    leverage = F.greatest("expected_share", F.lit(1.0))
    initial_weight = F.col(WEIGHT) / F.greatest(F.abs(LABEL), leverage) ** 2
    model = regression.fit(examples.withColumn(WEIGHT, initial_weight))
    scaled_error = F.greatest(
        F.abs(F.col(LABEL) - F.col("prediction")) / _HUBER_DELTA, leverage
    )
    for _ in range(_IRLS_ITERATIONS):
        reweighted_df = model.transform(examples).withColumn(
            WEIGHT, F.col(WEIGHT) / scaled_error / leverage
        )
        model = regression.fit(reweighted_df.drop("prediction"))
    return model


def _train_test_split(ledger: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split into adjudicated claims billed before the cutoff and all billed on or after it."""
    before_cutoff = F.col("billed_date") < cutoff
    has_remittance = F.col("remittances") > 0
    no_estimate = or_zero("estamtdue") <= 0
    priced_df = ledger.filter(
        F.col("billed_date").isNotNull() & (F.col("totalcharges") > 0)
    )
    claims = materialize(
        priced_df.filter(has_remittance | ~before_cutoff).select(
            "claimid",
            "billed_date",
            "totalcharges",
            F.when(has_remittance, F.col("paid")).alias("paid"),
            no_estimate.alias("no_estimate"),
            F.when(~no_estimate, _share_of_charge("estamtdue")).alias("expected_share"),
            (or_zero(whole_number("attendingphysiciannpi")) == 0).alias("no_physician"),
            charge_level().alias("charge_level"),
            whole_number("admissiontype").alias("admission_type"),
            normalize_label("hospitaltype").alias("hospitaltype"),
            F.when(no_estimate, normalize_label("hospitaltype")).alias(
                "hospitaltype_without_estimate"
            ),
        )
    )
    return claims.filter(before_cutoff), claims.filter(~before_cutoff)


def _share_of_charge(amount_col: str) -> Column:
    return safe_divide(F.col(amount_col), F.col("totalcharges"))
