"""Builders for the five dimension tables of the star schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimhouse.functions.dates import calendar_attributes, to_calendar_date
from claimhouse.functions.defaults import UNKNOWN, or_unknown, or_zero
from claimhouse.functions.parsing import whole_number
from claimhouse.model.details import with_remittance_time
from claimhouse.model.rules import DEFAULT_RULES, Rules
from claimhouse.operators.latest import get_latest_rows, get_min_row_per_key
from claimhouse.operators.skew import join_small_table
from claimhouse.runtime.scratch import materialize
from claimhouse.sources.delivery import Delivery

DIM_DATE = "dim_date"
DIM_PROVIDER = "dim_provider"
DIM_FACILITY = "dim_facility"
DIM_PATIENT = "dim_patient"
DIM_PAYER = "dim_payer"
DIMENSIONS = (DIM_DATE, DIM_PROVIDER, DIM_FACILITY, DIM_PATIENT, DIM_PAYER)

# Ordering columns used to select the latest claim header or remittance.
HEADER_TIME_COLUMNS = ("importdate", "billeddate")
REMITTANCE_TIME_COLUMNS = ("modified_at",)

# Defaults for null facility attributes. The id and postal code are left null.
FACILITY_DEFAULTS = {
    "bedsize": 0,
    "hospitaltype": UNKNOWN,
    "teachingstatus": UNKNOWN,
    "region": UNKNOWN,
    "geographicclassification": UNKNOWN,
}


def id_column(dimension: str) -> str:
    """Return the name of the dimension's key column, which the fact table references."""
    return f"{dimension}_id"


def build_dimension(
    name: str, sources: Delivery, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the named dimension, reading only the source table it needs."""
    builders = {
        DIM_DATE: lambda: dim_date(sources.claims),
        DIM_PROVIDER: lambda: dim_provider(sources.claims, rules),
        DIM_FACILITY: lambda: dim_facility(sources.facilities, rules),
        DIM_PATIENT: lambda: dim_patient(sources.claims, rules),
        DIM_PAYER: lambda: dim_payer(sources.remittances, rules),
    }
    return builders[name]()


def build_all_dimensions(
    sources: Delivery, rules: Rules = DEFAULT_RULES
) -> dict[str, DataFrame]:
    """Build all five dimensions, keyed by table name."""
    return {name: build_dimension(name, sources, rules) for name in DIMENSIONS}


def dim_date(claims: DataFrame) -> DataFrame:
    """Build the date dimension from billed dates, with surrogate keys 1..N in date order."""
    return build_date_rows(get_billed_dates(claims), after=F.lit(0))


def get_billed_dates(claims: DataFrame) -> DataFrame:
    """Return the distinct billed dates as ``full_date``."""
    billed_claims = claims.filter(F.col("billeddate").isNotNull())
    return billed_claims.select(
        to_calendar_date("billeddate").alias("full_date")
    ).distinct()


def build_date_rows(dates: DataFrame, after: Column) -> DataFrame:
    """Build date dimension rows from distinct dates, with ids starting at ``after + 1``."""
    # An unpartitioned window is safe: its size depends on the number of dates, not claims.
    date_id = after + F.row_number().over(Window.orderBy("full_date"))
    dates_with_ids = dates.select(
        date_id.cast("bigint").alias("dim_date_id"), "full_date"
    )
    return dates_with_ids.withColumns(calendar_attributes("full_date"))


def dim_provider(claims: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build one row per provider, with the NPIs and taxonomy from its latest claim."""
    return build_provider_versions(claims, rules).drop(*HEADER_TIME_COLUMNS)


def build_provider_versions(
    claims: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build ``dim_provider`` rows with the ``HEADER_TIME_COLUMNS`` of their source claims."""
    attributes = {
        "attending_npi": or_zero(whole_number("attendingphysiciannpi")),
        "rendering_npi": or_zero(whole_number("renderingprovidernpi")),
        "provider_taxonomy": or_unknown("attendingphysiciantaxonomy"),
    }
    candidates = claims.filter(F.col("providerid").isNotNull())
    if not claims.isStreaming:
        candidates = _filter_latest_import(candidates, rules)
    cleaned = candidates.withColumns(
        {"dim_provider_id": F.col("providerid"), **attributes}
    )
    return get_latest_rows(
        cleaned,
        ["dim_provider_id"],
        HEADER_TIME_COLUMNS,
        [*attributes],
        nulls_latest=rules.nulls_latest,
    )


def _filter_latest_import(claims: DataFrame, rules: Rules) -> DataFrame:
    """Filter to each provider's latest import date to avoid parsing and sorting older headers."""
    null_sentinel = F.lit(2**31 - 1 if rules.nulls_latest else -(2**31))
    day = F.coalesce(F.unix_date(to_calendar_date("importdate")), null_sentinel)
    latest_days = materialize(
        claims.groupBy("providerid").agg(F.max(day).alias("_last_day"))
    )
    return join_small_table(claims, latest_days, "providerid", "inner").filter(
        day == F.col("_last_day")
    )


def dim_facility(facilities: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the facility dimension from distinct records, with defaults for null attributes.

    Defaults are applied after deduplication, so the result can contain duplicate ids and even
    identical rows unless ``rules.unique_keys`` is set.
    """
    df = get_distinct_facilities(facilities).fillna(FACILITY_DEFAULTS)
    return get_min_row_per_key(df, "dim_facility_id") if rules.unique_keys else df


def get_distinct_facilities(facilities: DataFrame) -> DataFrame:
    """Return the distinct facility records, preserving nulls."""
    facility_id = F.col("providerid").alias("dim_facility_id")
    return facilities.select(facility_id, *FACILITY_DEFAULTS, "facilityzip").distinct()


def dim_patient(claims: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return distinct combinations of patient keys and admission codes; patient ids can repeat."""
    df = select_patient_attributes(claims)
    return (
        get_min_row_per_key(df, "dim_patient_id")
        if rules.unique_keys
        else df.distinct()
    )


def select_patient_attributes(claims: DataFrame) -> DataFrame:
    """Select each header's cleaned patient keys and admission codes as ``dim_patient`` columns."""
    return claims.select(
        F.col("patient_key").alias("dim_patient_id"),
        or_unknown("uniquepatient_key").alias("unique_patient_key"),
        *admission_codes(),
    )


def admission_codes() -> list[Column]:
    """Return numeric ``admission_type`` and ``admission_source`` columns, 0 if unparseable."""
    return [
        or_zero(whole_number("admissiontype")).alias("admission_type"),
        or_zero(whole_number("admissionsource")).alias("admission_source"),
    ]


def dim_payer(remittances: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build one row per payer id, with the name from its latest remittance."""
    return build_payer_versions(remittances, rules).drop(*REMITTANCE_TIME_COLUMNS)


def build_payer_versions(
    remittances: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build ``dim_payer`` rows with the ``REMITTANCE_TIME_COLUMNS`` of their source remittances."""
    latest_is_null = F.col("has_undated") & F.lit(rules.nulls_latest)
    payer_names = aggregate_payer_name_usage(remittances, rules).withColumn(
        "modified_at", F.when(~latest_is_null, F.col("last_dated"))
    )
    return get_latest_rows(
        payer_names,
        ["dim_payer_id"],
        REMITTANCE_TIME_COLUMNS,
        ["payer_name"],
        nulls_latest=rules.nulls_latest,
    )


def aggregate_payer_name_usage(
    remittances: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate remittance timestamps by payer id and name.

    ``last_dated`` is the latest timestamp, and ``has_undated`` flags any null timestamp. Each payer
    has few names, so this hash aggregate avoids sorting all remittances to find the latest.
    """
    payer_id = F.col("eobpayerid")
    payer_name = or_unknown("eobpayername")
    return (
        with_remittance_time(remittances.filter(payer_id.isNotNull()), rules)
        .groupBy(payer_id.alias("dim_payer_id"), payer_name.alias("payer_name"))
        .agg(
            F.max("modified_at").alias("last_dated"),
            F.bool_or(F.isnull("modified_at")).alias("has_undated"),
        )
    )
