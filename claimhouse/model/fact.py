"""The claims fact table: one row per combination of header, matching facility and patient row.

The facility and patient dimensions contribute only their join fan-out, so only their row counts per
key are joined. The provider and payer dimensions contain every referenced id exactly once, so those
joins would have no effect and are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimhouse.functions.dates import to_calendar_date, in_year
from claimhouse.functions.defaults import UNKNOWN_ID, or_unknown, or_zero
from claimhouse.model import dimensions
from claimhouse.model.details import aggregate_claim_payments, claim_units
from claimhouse.model.rules import DEFAULT_RULES, Rules
from claimhouse.operators.numbering import NumberedRows, number_rows
from claimhouse.operators.skew import (
    HotKeys,
    find_hot_keys,
    hint_hash_join_if_small,
    skew_join,
    join_small_table,
    repartition_hot_duplicates,
)
from claimhouse.operators.weights import ROW_WEIGHT, copies
from claimhouse.sources.delivery import Delivery

FACT_TABLE = "fact_claims"
FACT_ID = "fact_claim_id"
STAR_TABLES = (*dimensions.DIMENSIONS, FACT_TABLE)
FACT_COLUMNS = (
    FACT_ID,
    "provider_id",
    "facility_id",
    "patient_id",
    "payer_id",
    "date_id",
    "billed_date",
    "totalcharges",
    "estamtdue",
    "total_units",
    "total_paid_amount",
    "total_adjustment_amount",
)

# Extra column on weighted facts: the factor of the row weight due to duplicate facility keys.
FACILITY_ROW_COUNT = "facility_rows"

# Fact columns derived from the claim header. The claim totals are constant within a claim.
HEADER_COLUMNS = (
    "provider_id",
    "facility_id",
    "patient_id",
    "date_id",
    "billed_date",
    "totalcharges",
    "estamtdue",
)
TOTAL_COLUMNS = (
    "payer_id",
    "total_units",
    "total_paid_amount",
    "total_adjustment_amount",
)

# Columns of a fact row before the claim totals are joined.
BASE_FACT_COLUMNS = (FACT_ID, "claimid", "providerid", *HEADER_COLUMNS)

_SOURCE_COLUMNS = (
    "claimid",
    "providerid",
    "patient_key",
    "billeddate",
    "totalcharges",
    "estamtdue",
)


def build_weighted_headers(
    claims: DataFrame,
    dim_facility: DataFrame,
    dim_patient: DataFrame,
    dim_date: DataFrame | None = None,
) -> DataFrame:
    """Return each header's ``HEADER_COLUMNS``, with its fact row count as ``ROW_WEIGHT``.

    The result also includes ``claimid``, the raw ``providerid`` and ``FACILITY_ROW_COUNT``.
    ``date_id`` is added only if ``dim_date`` is given. ``dim_patient`` may be weighted.
    """
    duplicate_patients = (
        dim_patient.groupBy(F.col("dim_patient_id").alias("patient_key"))
        .agg(F.sum(copies(dim_patient)).alias("patient_rows"))
        .filter(F.col("patient_rows") > 1)
    )
    hot_keys = find_hot_keys(claims, "patient_key")
    df = repartition_hot_duplicates(claims.select(*_SOURCE_COLUMNS), hot_keys)
    df = skew_join(
        df, [hint_hash_join_if_small(duplicate_patients)], "patient_key", hot_keys
    )
    headers = join_small_table(
        df, count_facility_rows(dim_facility), "providerid"
    ).select(
        "claimid",
        "providerid",
        or_zero("providerid").alias("provider_id"),
        F.nvl2(FACILITY_ROW_COUNT, "providerid", F.lit(UNKNOWN_ID)).alias(
            "facility_id"
        ),
        or_unknown("patient_key").alias("patient_id"),
        to_calendar_date("billeddate").alias("billed_date"),
        "totalcharges",
        "estamtdue",
        _default_to_one(FACILITY_ROW_COUNT).alias(FACILITY_ROW_COUNT),
        (_default_to_one(FACILITY_ROW_COUNT) * _default_to_one("patient_rows")).alias(
            ROW_WEIGHT
        ),
    )
    return headers if dim_date is None else _with_date_id(headers, dim_date)


def assign_fact_ids(headers: DataFrame, first_id: int = 1) -> NumberedRows:
    """Expand weighted headers into ``BASE_FACT_COLUMNS`` rows with sequential fact ids.

    Ids are ordered by claim id, then by the header columns. Claim totals cannot affect the order,
    so they are joined after the sort.
    """
    order_by = [F.asc_nulls_last(column) for column in ("claimid", *HEADER_COLUMNS)]
    return number_rows(
        headers.select(*BASE_FACT_COLUMNS[1:], ROW_WEIGHT), order_by, FACT_ID, first_id
    )


def build_fact_id_mapping(headers: DataFrame) -> DataFrame:
    """Map the ids from ``assign_fact_ids`` to their claim and facility, sorting less data.

    Rows within a claim are ordered by provider and facility first. The remaining columns matter
    only where null providers interleave with a real provider whose id equals ``UNKNOWN_ID``.
    """
    has_unknown_id = F.col("provider_id") == UNKNOWN_ID
    tiebreakers = {
        name: F.when(has_unknown_id, F.col(name)) for name in HEADER_COLUMNS[2:]
    }
    base_facts = assign_fact_ids(headers.withColumns(tiebreakers)).rows
    return base_facts.select(FACT_ID, "claimid", "providerid", "facility_id")


def finalize_facts(
    base_facts: DataFrame, units: DataFrame, payments: DataFrame
) -> DataFrame:
    """Join claim totals to the rows from ``assign_fact_ids`` and select the final fact columns."""
    facts = _with_claim_totals(
        base_facts, units, payments, find_hot_keys(base_facts, "claimid")
    )
    return facts.select(*FACT_COLUMNS)


def build_weighted_facts(
    sources: Delivery,
    rules: Rules = DEFAULT_RULES,
    *,
    dates: bool = False,
    units: bool = False,
    payments: bool = False,
    billed_year: int | None = None,
) -> DataFrame:
    """Run ``build_weighted_headers`` on the sources and add the requested optional columns.

    Reports and checks give the same results on these rows as on the stored fact table, without the
    cost of expanding, numbering and writing them. ``billed_year`` filters to one year at the scan,
    because a later filter cannot be pushed down once the rows have been salted.
    """
    claims = sources.claims
    if billed_year is not None:
        claims = claims.filter(in_year(to_calendar_date("billeddate"), billed_year))
    headers = build_weighted_headers(
        claims,
        dimensions.dim_facility(sources.facilities, rules),
        dimensions.dim_patient(sources.claims, rules),
        dimensions.dim_date(sources.claims) if dates else None,
    )
    if not (units or payments):
        return headers
    return _with_claim_totals(
        headers,
        claim_units(sources.charge_lines) if units else None,
        aggregate_claim_payments(sources.remittances, rules) if payments else None,
        find_hot_keys(claims, "claimid"),
    )


def with_dimension_attributes(
    fact: DataFrame, dimension: DataFrame, *attributes: str
) -> DataFrame:
    """Join dimension attributes, taking each attribute's maximum per id to avoid fan-out."""
    dimension_id = dimension.columns[0]
    join_key = dimension_id.removeprefix("dim_")
    max_exprs = (F.max(name).alias(name) for name in attributes)
    lookup = dimension.groupBy(F.col(dimension_id).alias(join_key)).agg(*max_exprs)
    return join_small_table(fact, lookup, join_key).select(*fact.columns, *attributes)


def count_facility_rows(dim_facility: DataFrame) -> DataFrame:
    """Count facility rows per ``providerid`` as ``FACILITY_ROW_COUNT``."""
    provider_id = F.col("dim_facility_id").alias("providerid")
    return dim_facility.groupBy(provider_id).agg(F.count("*").alias(FACILITY_ROW_COUNT))


def _with_claim_totals(
    df: DataFrame,
    units: DataFrame | None,
    payments: DataFrame | None,
    hot_keys: HotKeys,
) -> DataFrame:
    totals = [table for table in (units, payments) if table is not None]
    df = skew_join(df, totals, "claimid", hot_keys)
    if payments is None:
        return df
    filled_columns = {
        "payer_id": or_unknown("eobpayerid"),
        "total_paid_amount": or_zero("total_paid_amount"),
        "total_adjustment_amount": or_zero("total_adjustment_amount"),
    }
    return df.withColumns(filled_columns).drop(
        "eobpayerid", "modified_at", "remittances"
    )


def _default_to_one(count_column: str) -> Column:
    return F.coalesce(count_column, F.lit(1))


def _with_date_id(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    date_lookup = dim_date.select(
        F.col("full_date").alias("billed_date"), "dim_date_id"
    )
    # Safe to broadcast: even 10,000 years of dates take only about 40 MB.
    joined = facts.join(F.broadcast(date_lookup), "billed_date", "left")
    return joined.withColumn("date_id", or_zero("dim_date_id")).drop("dim_date_id")
