"""Control totals for stored tables, compact enough to compare manually between runs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimhouse.functions.defaults import or_zero
from claimhouse.functions.money import GRAND_TOTAL_TYPE, SUBTOTAL_TYPE
from claimhouse.functions.units import try_cast_units, widen_for_sum
from claimhouse.model.dimensions import DIMENSIONS, id_column
from claimhouse.model.fact import FACT_TABLE, FACT_ID, STAR_TABLES
from claimhouse.operators.combine import union_all
from claimhouse.sources.namespace import Namespace

_ID_COLUMNS = {FACT_TABLE: FACT_ID, **{name: id_column(name) for name in DIMENSIONS}}


def summarize_warehouse_tables(warehouse: Namespace) -> DataFrame:
    """Return ``row_count`` for every stored table and ``distinct_keys`` for star schema tables."""
    return union_all(
        count_rows_and_keys(name, warehouse.read(name)) for name in warehouse.tables()
    )


def summarize_published_tables(spark: SparkSession, database: str) -> DataFrame:
    """Return ``count_rows_and_keys`` plus ``column_count`` for each published star schema table."""
    tables = {name: spark.table(f"{database}.{name}") for name in STAR_TABLES}
    return union_all(
        count_rows_and_keys(name, df).withColumn("column_count", F.lit(len(df.columns)))
        for name, df in tables.items()
    )


def count_rows_and_keys(name: str, df: DataFrame) -> DataFrame:
    """Return one row: ``table_name``, ``row_count`` and ``distinct_keys`` (star schema only)."""
    if name == FACT_TABLE:
        return _count_ids_with_bitmap(df, FACT_ID).select(
            F.lit(name).alias("table_name"), "*"
        )
    key_count = (
        F.count_distinct(_ID_COLUMNS[name]) if name in _ID_COLUMNS else F.lit(None)
    )
    return df.agg(
        F.lit(name).alias("table_name"),
        F.count("*").alias("row_count"),
        key_count.cast("bigint").alias("distinct_keys"),
    )


def fact_totals_by_year(fact: DataFrame) -> DataFrame:
    """Return the fact table's row count, id range and measure totals per billing year."""
    return fact.groupBy(F.year("billed_date").alias("billed_year")).agg(
        F.count("*").alias("fact_rows"),
        F.min(FACT_ID).alias("first_id"),
        F.max(FACT_ID).alias("last_id"),
        F.sum("totalcharges").cast(SUBTOTAL_TYPE).alias("total_charges"),
        try_cast_units(F.sum(widen_for_sum("total_units"))).alias("total_units"),
        F.sum("total_paid_amount").cast(GRAND_TOTAL_TYPE).alias("total_paid"),
    )


def summarize_report_totals(
    results: Namespace, measures: Mapping[str, str]
) -> DataFrame:
    """Return the row count and measure total for each stored report named in ``measures``."""
    return union_all(
        results.read(name).agg(
            F.lit(name).alias("report"),
            F.count("*").alias("row_count"),
            F.sum(measure).cast(GRAND_TOTAL_TYPE).alias("measure_total"),
        )
        for name, measure in measures.items()
    )


def line_totals_by_claim(charge_lines: DataFrame) -> DataFrame:
    """Return the line count, count of lines with units and total charges per claim."""
    return charge_lines.groupBy("claimid").agg(
        F.count("*").alias("line_count"),
        F.count("units").alias("lines_with_units"),
        F.sum("charges").cast(SUBTOTAL_TYPE).alias("line_total"),
    )


def _count_ids_with_bitmap(df: DataFrame, key: str) -> DataFrame:
    """Count rows and distinct ids exactly, shuffling one bitmap per 64 consecutive ids."""
    bit_mask = F.expr(f"shiftleft(1L, int({key} & 63))")
    bitmap_counts = df.groupBy(F.shiftright(key, 6)).agg(
        F.count("*").alias("rows"), F.bit_count(F.bit_or(bit_mask)).alias("ids")
    )
    return bitmap_counts.agg(
        or_zero(F.sum("rows")).alias("row_count"),
        or_zero(F.sum("ids")).alias("distinct_keys"),
    )
