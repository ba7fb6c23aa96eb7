"""Impute a claim's admission type from its other header fields."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimhouse.functions.parsing import whole_number
from claimhouse.learning.features import TRAINING_CUTOFF, charge_level, normalize_label
from claimhouse.model.ledger import current_claims
from claimhouse.operators.skew import join_small_table
from claimhouse.runtime.scratch import materialize

# Additive smoothing: the pseudocount per (type, value) pair and the assumed values per feature.
_SMOOTHING = 0.02
_VOCABULARY_SIZE = 2500


def impute_admission_type(
    claims: DataFrame, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return ``predicted_type`` for claims that are unlabeled, undated or billed from ``cutoff`` on.

    Trains a naive Bayes classifier on claims with a valid type billed before ``cutoff``, using
    admission source, physician specialty and charge level as features. The model is a table of
    counts, so it supports any number of classes.
    """
    actual_type = F.col("actual_type")
    features = (
        normalize_label("admissionsource"),
        normalize_label("attendingphysiciantaxonomy"),
        charge_level(),
    )
    features_df = materialize(
        current_claims(claims).select(
            "claimid",
            "billed_date",
            F.nullifzero(whole_number("admissiontype")).alias("actual_type"),
            F.array(
                *(F.xxhash64(F.lit(i), feature) for i, feature in enumerate(features))
            ).alias("clues"),
        )
    )
    is_training = actual_type.isNotNull() & (F.col("billed_date") < cutoff).eqNullSafe(
        True
    )
    training_df = features_df.filter(is_training)
    scoring_df = features_df.filter(~is_training)
    examples = training_df.select(actual_type.alias("type"), "clues")
    predictions = materialize(
        _predict_types(examples, scoring_df.select("clues").distinct())
    )
    return join_small_table(scoring_df, predictions, "clues").select(
        "claimid", actual_type, "predicted_type"
    )


def _predict_types(examples: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Return ``predicted_type`` for each distinct feature array (``clues``) in ``scoring_df``.

    A class's log probability is a base score, which assumes none of the feature values occurred
    with it in training, plus a gain for each value that did. Only classes with a gain and the class
    with the highest base score can rank first, so no other classes are scored.
    """
    row_count = F.count("*")
    num_features = F.max(F.size("clues"))
    base_score = F.ln(row_count) + num_features * F.ln(
        _SMOOTHING / (row_count + _SMOOTHING * _VOCABULARY_SIZE)
    )
    base_scores = materialize(examples.groupBy("type").agg(base_score.alias("base")))
    gains = (
        examples.select("type", F.explode("clues").alias("clue"))
        .groupBy("type", "clue")
        .agg(F.log1p(row_count / _SMOOTHING).cast("decimal(12,9)").alias("gain"))
    )
    scores = (
        scoring_df.withColumn("clue", F.explode("clues"))
        .join(join_small_table(gains, base_scores, "type"), "clue", "left")
        .groupBy("clues", "type")
        .agg((F.max("base") + F.sum("gain")).alias("score"))
    )
    fallback = base_scores.agg(
        F.max(F.struct(F.col("base").alias("score"), "type"))
    ).scalar()
    best_scores = scores.groupBy("clues").agg(
        F.max(F.struct("score", "type")).alias("best")
    )
    return best_scores.select(
        "clues", F.greatest("best", fallback)["type"].alias("predicted_type")
    )
