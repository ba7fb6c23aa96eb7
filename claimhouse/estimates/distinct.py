"""Approximate distinct counts using HyperLogLog sketches, which can be persisted and merged."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimhouse.functions.defaults import is_known_key, or_zero
from claimhouse.model.ledger import with_facility
from claimhouse.operators.combine import combine_summaries
from claimhouse.runtime.session import get_shuffle_partitions
from claimhouse.sources.schemas import CLAIMS

# 2^15 registers: at most 32 KB per sketch, for a standard error of 0.6%.
SKETCH_BITS = 15


def patient_sketches(claims: DataFrame, facilities: DataFrame) -> DataFrame:
    """Build one HLL ``sketch`` of patient tokens per ``region`` and ``billed_year``."""
    valid_claims = claims.filter(
        F.col("billeddate").isNotNull() & is_known_key("uniquepatient_key")
    )
    visits = valid_claims.withColumn("billed_year", F.year("billeddate"))
    return (
        with_facility(visits, facilities)
        .groupBy("region", "billed_year")
        .agg(F.hll_sketch_agg("uniquepatient_key", SKETCH_BITS).alias("sketch"))
    )


def estimate_patients_with_subtotals(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``patients`` per region and year. A null in either key marks a subtotal."""
    patient_count = F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("patients")
    return sketches.cube("region", "billed_year").agg(patient_count)


def estimate_claim_coverage(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count each table's rows and estimate its distinct claims and how many have a claim header.

    Each table is scanned once and no claim ids are shuffled. The intersection is estimated by
    inclusion-exclusion: the sum of the two distinct counts minus the count of their union.
    """
    summaries = combine_summaries(
        *(_count_and_sketch(df).toDF(name) for name, df in tables.items())
    )
    per_table = summaries.withColumn("headers", F.col(CLAIMS)["sketch"]).unpivot(
        "headers", list(tables), "table_name", "summary"
    )
    claim_count = F.hll_sketch_estimate("summary.sketch")
    header_count = F.hll_sketch_estimate("headers")
    # The sketch of an empty table uses Spark's default lgConfigK.
    union_sketch = F.hll_union(
        "summary.sketch", "headers", allowDifferentLgConfigK=True
    )
    overlap = claim_count + header_count - F.hll_sketch_estimate(union_sketch)
    matched_count = F.when(F.col("table_name") == CLAIMS, claim_count).otherwise(
        F.greatest(F.least(overlap, claim_count, header_count), F.lit(0))
    )
    return per_table.select(
        "table_name",
        "summary.row_count",
        claim_count.alias("claims"),
        matched_count.alias("claims_with_header"),
    )


def _count_and_sketch(df: DataFrame) -> DataFrame:
    """Count rows and sketch claim ids, merging in two stages so no task receives every sketch."""
    bucket = F.spark_partition_id() % get_shuffle_partitions(df.sparkSession)
    agg_exprs = F.count("*").alias("rows"), F.hll_sketch_agg(
        "claimid", SKETCH_BITS
    ).alias("sketch")
    partial_aggs = df.withColumn("share", bucket).groupBy("share").agg(*agg_exprs)
    row_count = or_zero(F.sum("rows")).alias("row_count")
    return partial_aggs.agg(
        F.struct(row_count, F.hll_union_agg("sketch").alias("sketch"))
    )
