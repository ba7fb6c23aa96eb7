"""Data profiling: table sizes, column statistics and payer ids."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimhouse.functions.defaults import or_zero
from claimhouse.functions.naming import quoted
from claimhouse.operators.combine import union_all


def profile_table_sizes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its ``column_count``, ``row_count`` and ``null_cells``."""
    return union_all(_profile_table_size(name, df) for name, df in tables.items())


def describe_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table column with its data type and exact null and distinct counts."""
    return union_all(_profile_columns(name, df) for name, df in tables.items())


def profile_payer_ids(remittances: DataFrame) -> DataFrame:
    """Count remittances, distinct claims and distinct name spellings per raw payer id."""
    return remittances.groupBy("eobpayerid").agg(
        F.count("*").alias("remittances"),
        F.count_distinct("claimid").alias("claims"),
        F.count_distinct("eobpayername").alias("spellings"),
    )


def _profile_table_size(name: str, df: DataFrame) -> DataFrame:
    non_null_count = reduce(operator.add, map(F.count, _quoted_columns(df)))
    return df.agg(
        F.lit(name).alias("table_name"),
        F.lit(len(df.columns)).alias("column_count"),
        F.count("*").alias("row_count"),
        (F.count("*") * len(df.columns) - non_null_count).alias("null_cells"),
    )


def _profile_columns(name: str, df: DataFrame) -> DataFrame:
    """Profile all columns in a single scan by exploding each row into (position, value) rows."""
    cells = F.posexplode(
        F.array(*(column.cast("string") for column in _quoted_columns(df)))
    )
    counts = (
        df.select(cells.alias("place", "value"))
        .groupBy("place", "value")
        .count()
        .groupBy("place")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("count"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
        )
    )
    fields = F.lit(
        [[field.name.lower(), field.dataType.simpleString()] for field in df.schema]
    )
    schema_df = df.sparkSession.tvf.posexplode(fields).toDF("place", "field")
    return schema_df.join(counts, "place", "left").select(
        F.lit(name).alias("table_name"),
        F.col("field")[0].alias("column_name"),
        (F.col("place") + 1).alias("ordinal"),
        F.col("field")[1].alias("data_type"),
        *(
            or_zero(metric).alias(metric)
            for metric in ("row_count", "null_count", "distinct_count")
        ),
    )


def _quoted_columns(df: DataFrame) -> list[Column]:
    return [F.col(quoted(name)) for name in df.columns]
