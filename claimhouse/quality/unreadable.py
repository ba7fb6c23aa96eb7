"""Audit unparseable values that the load silently converts to null or a default."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimhouse.functions.parsing import local_timestamp, whole_number
from claimhouse.operators.combine import union_all
from claimhouse.sources.delivery import Delivery
from claimhouse.sources.namespace import Namespace
from claimhouse.sources.schemas import CHARGE_LINES, CLAIMS, REMITTANCES

# The parser for each leniently parsed source column, by table.
COLUMN_PARSERS = {
    CLAIMS: {
        "attendingphysiciannpi": whole_number,
        "renderingprovidernpi": whole_number,
        "admissiontype": whole_number,
        "admissionsource": whole_number,
    },
    CHARGE_LINES: {"units": whole_number},
    REMITTANCES: {"lastmodifieddate": local_timestamp},
}

PARSE_ERRORS_COLUMN = "unreadable"


def find_unparseable_rows(table: str, df: DataFrame) -> DataFrame:
    """Return full source rows with unparseable values, listing those in ``PARSE_ERRORS_COLUMN``."""
    failure_conditions = {
        column: F.col(column).isNotNull() & parser(column).isNull()
        for column, parser in COLUMN_PARSERS[table].items()
    }
    errors = F.array(
        *(
            F.when(failed, _parse_error_struct(column))
            for column, failed in failure_conditions.items()
        )
    )
    invalid_df = df.filter(reduce(operator.or_, failure_conditions.values()))
    return invalid_df.withColumn(PARSE_ERRORS_COLUMN, F.array_compact(errors))


def audit_unparseable_values(sources: Delivery, output: Namespace) -> DataFrame:
    """Write each table's invalid rows to ``<table>_unreadable`` and count each unparseable value.

    The counts are computed from the written rows, so the sources are parsed only once.
    """
    with output.transaction():
        stored_tables = output.replace_all(
            {
                f"{t}_unreadable": find_unparseable_rows(t, sources.table(t))
                for t in COLUMN_PARSERS
            }
        )
    errors = union_all(
        df.select(F.lit(table).alias("table_name"), F.inline(PARSE_ERRORS_COLUMN))
        for table, df in zip(COLUMN_PARSERS, stored_tables.values(), strict=True)
    )
    return errors.groupBy(*errors.columns).agg(F.count("*").alias("row_count"))


def _parse_error_struct(column: str) -> Column:
    raw_value = F.col(column).cast("string").alias("raw_value")
    return F.struct(F.lit(column).alias("column_name"), raw_value)
