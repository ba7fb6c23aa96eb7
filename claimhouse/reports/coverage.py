"""Join coverage: fact rows that are dropped or fanned out when joined to a dimension."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimhouse.functions.defaults import or_zero
from claimhouse.functions.money import total
from claimhouse.model.dimensions import id_column
from claimhouse.operators.combine import union_all
from claimhouse.operators.weights import copies, weighted_value

REPORTED_DIMENSIONS = ("date", "facility", "patient", "payer")


def dimension_coverage(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the fact rows and charges that a join drops or multiplies, per reported dimension.

    A fact row is dropped if its key matches no dimension row, and multiplied if it matches several.
    The four foreign keys are unpivoted into one column, so the fact table is scanned only once.
    """
    keys = F.array(*(_tagged_key(name, f"{name}_id") for name in REPORTED_DIMENSIONS))
    fact_keys = fact.select(
        F.inline(keys),
        copies(fact).alias("rows"),
        weighted_value(fact, "totalcharges").alias("charges"),
    )
    dimension_keys = (
        _select_dimension_keys(name, dimensions[f"dim_{name}"])
        for name in REPORTED_DIMENSIONS
    )
    dimension_names = F.lit(list(REPORTED_DIMENSIONS))
    placeholder_rows = fact.sparkSession.tvf.explode(dimension_names).toDF("dimension")
    key_totals = (
        union_all([fact_keys, *dimension_keys, placeholder_rows])
        .groupBy("dimension", "key")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("charges").alias("charges"),
            F.count("partner").alias("partners"),
        )
    )
    row_count = F.col("rows")
    charges = F.col("charges")
    match_count = F.col("partners")
    return key_totals.groupBy("dimension").agg(
        or_zero(F.sum(F.when(match_count == 0, row_count))).alias("dropped_rows"),
        total(F.when(match_count == 0, charges)).alias("dropped_charges"),
        or_zero(F.sum(F.when(match_count > 1, row_count))).alias("multiplied_rows"),
        total(F.when(match_count > 1, charges * (match_count - 1))).alias(
            "extra_charges"
        ),
    )


def _select_dimension_keys(name: str, dimension: DataFrame) -> DataFrame:
    tagged_df = dimension.select(
        _tagged_key(name, id_column(f"dim_{name}")).alias("tagged")
    )
    return tagged_df.select("tagged.*", F.lit(True).alias("partner"))


def _tagged_key(dimension: str, column: str) -> Column:
    return F.struct(
        F.lit(dimension).alias("dimension"), F.col(column).cast("string").alias("key")
    )
