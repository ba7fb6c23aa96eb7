"""Row-level diffs between two stored warehouses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimhouse.functions.defaults import or_zero
from claimhouse.model.fact import FACT_ID, STAR_TABLES
from claimhouse.operators.combine import combine_summaries, union_all
from claimhouse.sources.namespace import Namespace

# These keys depend on the order in which deliveries were loaded, not on their contents.
SURROGATE_KEYS = ("dim_date_id", "date_id", FACT_ID)


def compare_warehouses(
    first: Namespace, second: Namespace, output: Namespace
) -> DataFrame:
    """Count the rows common to both warehouses and unique to each, per star schema table.

    Surrogate keys are ignored. Each table's ``diff_rows`` result is written to ``output`` as
    ``<table>_differences``; neither warehouse is modified.
    """
    diffs = {
        f"{name}_differences": diff_rows(
            first.read(name).drop(*SURROGATE_KEYS),
            second.read(name).drop(*SURROGATE_KEYS),
        )
        for name in STAR_TABLES
    }
    with output.transaction():
        stored_diffs = output.replace_all(diffs).values()
    return union_all(
        _summarize_diff(name, first.read(name), diff_df)
        for name, diff_df in zip(STAR_TABLES, stored_diffs)
    )


def diff_rows(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return rows whose counts differ, with the ``side`` that has more and its ``surplus``."""
    signed_df = first.withColumn("lead", F.lit(1)).unionByName(
        second.withColumn("lead", F.lit(-1))
    )
    count_diff = F.col("lead")
    return (
        signed_df.groupBy(*first.columns)
        .agg(F.sum(count_diff).alias("lead"))
        .filter(count_diff != 0)
        .withColumn("side", F.when(count_diff > 0, "first").otherwise("second"))
        .withColumn("surplus", F.abs(count_diff))
        .drop("lead")
    )


def _summarize_diff(name: str, first: DataFrame, diff_df: DataFrame) -> DataFrame:
    surplus_aggs = (
        or_zero(F.sum(F.when(F.col("side") == side, F.col("surplus")))).alias(
            f"only_{side}"
        )
        for side in ("first", "second")
    )
    counts = combine_summaries(
        first.agg(F.count("*").alias("first_rows")), diff_df.agg(*surplus_aggs)
    )
    common_count = (F.col("first_rows") - F.col("only_first")).alias("common_rows")
    return counts.select(
        F.lit(name).alias("table_name"), common_count, "only_first", "only_second"
    )
