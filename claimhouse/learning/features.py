"""Build feature vectors from claim headers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimhouse.functions.defaults import or_unknown, or_zero
from claimhouse.runtime.scratch import materialize

# Claims billed before this date are used for training; those billed on or after it are scored.
TRAINING_CUTOFF = date(2023, 1, 1)

FEATURES = "features"
LABEL = "label"
WEIGHT = "weight"


@dataclass(frozen=True)
class FeatureSet:
    """A model's input columns. Numeric nulls become 0 and categorical nulls become ``'unknown'``.

    Categorical features are hashed into ``slots`` buckets, so model size is fixed, no pass is
    needed to build a vocabulary, and unseen values need no special handling.
    """

    numbers: Sequence[str]
    categories: Sequence[str]
    slots: int

    def add(self, df: DataFrame) -> DataFrame:
        """Add the ``FEATURES`` vector column."""
        numeric_cols = {
            f"_{name}": or_zero(F.col(name).cast("double")) for name in self.numbers
        }
        categorical_cols = {
            f"_{name}": or_unknown(F.col(name).cast("string"))
            for name in self.categories
        }
        hasher = FeatureHasher(
            inputCols=list(categorical_cols),
            outputCol="_hashed",
            numFeatures=self.slots,
        )
        assembler = VectorAssembler(
            inputCols=[*numeric_cols, "_hashed"], outputCol=FEATURES
        )
        features_df = assembler.transform(
            hasher.transform(df.withColumns(numeric_cols | categorical_cols))
        )
        return features_df.select(*df.columns, FEATURES)

    def examples(self, df: DataFrame, label: Column) -> DataFrame:
        """Build training examples with ``FEATURES``, ``LABEL`` and ``WEIGHT`` columns.

        Rows with identical features and label are aggregated into one weighted example. The fit is
        unchanged, but iteration cost depends on distinct examples rather than the claim count.
        """
        grouped = df.groupBy(
            *self.numbers, *self.categories, label.cast("double").alias(LABEL)
        )
        return self.add(materialize(grouped.agg(F.count("*").alias(WEIGHT))))


def normalize_label(column: str) -> Column:
    """Trim and uppercase a label to remove formatting inconsistencies in the source data."""
    return F.upper(F.trim(column))


def charge_level() -> Column:
    """Bucket total charges on a log2 scale where 0 is about 1,000. Null unless charges are positive."""
    return F.round(F.log2("totalcharges")).cast("int") - 10
