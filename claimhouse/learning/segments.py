"""Hospital clustering by claim volume, mean charge and paid ratio."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimhouse.functions.money import safe_divide
from claimhouse.learning.features import FEATURES
from claimhouse.model.ledger import is_priced_hospital_claim
from claimhouse.runtime.scratch import materialize

NUM_SEGMENTS = 5
MIN_CLAIMS = 5


def segment_facilities(
    ledger: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Return the profile and k-means ``segment`` of each hospital with at least ``MIN_CLAIMS``."""
    total_charges = F.sum("totalcharges")
    profiles = materialize(
        ledger.filter(is_priced_hospital_claim())
        .groupBy("providerid")
        .agg(
            F.count("*").alias("claims"),
            safe_divide(total_charges, F.count("*")).alias("mean_charge"),
            safe_divide(F.sum("paid"), total_charges).alias("paid_ratio"),
        )
        .filter(F.col("claims") >= MIN_CLAIMS)
        # Sort so that the seeded centroid initialization is reproducible.
        .sortWithinPartitions("providerid")
    )
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))

    feature_vector = array_to_vector(
        F.array(F.ln("claims"), F.ln("mean_charge"), "paid_ratio")
    )
    features_df = profiles.withColumn("point", feature_vector)
    scaler = StandardScaler(inputCol="point", outputCol=FEATURES, withMean=True)
    model = Pipeline(stages=[scaler, KMeans(k=num_segments, seed=seed, tol=0.02)]).fit(
        features_df
    )
    return model.transform(features_df).select(
        *profiles.columns, F.col("prediction").alias("segment")
    )
