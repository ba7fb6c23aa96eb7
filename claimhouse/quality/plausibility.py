"""Consistency checks for values that parse correctly but contradict each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimhouse.functions.dates import to_calendar_date
from claimhouse.model.details import with_remittance_time
from claimhouse.model.dimensions import (
    get_distinct_facilities,
    aggregate_payer_name_usage,
)
from claimhouse.model.ledger import current_claims

# Headers can arrive up to about a year late. A delay of twice that suggests a mistyped year.
MAX_IMPORT_DELAY_DAYS = 730


def implausible_dates(
    claims: DataFrame,
    remittances: DataFrame,
    max_delay_days: int = MAX_IMPORT_DELAY_DAYS,
) -> DataFrame:
    """Find claims whose billing date conflicts with their import date or first remittance date.

    Uses each claim's latest header. ``finding`` is the first match among ``billed_after_import``,
    ``billed_long_before_import`` and ``answered_before_billing``.
    """
    first_remittance_dates = (
        with_remittance_time(remittances)
        .groupBy("claimid")
        .agg(F.min(to_calendar_date("modified_at")).alias("first_answered"))
    )
    delay_days = F.datediff("importdate", "billed_date")
    finding = (
        F.when(delay_days < 0, "billed_after_import")
        .when(delay_days > max_delay_days, "billed_long_before_import")
        .when(F.col("first_answered") < F.col("billed_date"), "answered_before_billing")
    )
    return (
        current_claims(claims, ["providerid"])
        .join(first_remittance_dates, "claimid", "left")
        .select("claimid", "providerid", "billed_date", "importdate", "first_answered")
        .withColumn("finding", finding)
        .dropna(subset="finding")
    )


def facility_conflicts(facilities: DataFrame) -> DataFrame:
    """Return one row per facility and ``attribute`` with conflicting values.

    ``versions`` counts the distinct values, including null. ``kind`` is ``gap`` if they differ only
    by a null, ``formatting`` if only in case or surrounding spaces, and otherwise ``contradiction``.
    """
    distinct_facilities = get_distinct_facilities(facilities).dropna(
        subset="dim_facility_id"
    )
    attributes = [
        F.col(name).cast("string")
        for name in distinct_facilities.drop("dim_facility_id").columns
    ]
    raw_count = F.count_distinct("value")
    normalized_count = F.count_distinct(F.upper(F.trim("value")))
    kind = (
        F.when(normalized_count > 1, "contradiction")
        .when(raw_count > 1, "formatting")
        .otherwise("gap")
    )
    return (
        distinct_facilities.unpivot("dim_facility_id", attributes, "attribute", "value")
        .groupBy(F.col("dim_facility_id").alias("providerid"), "attribute")
        .agg(
            (raw_count + F.max(F.isnull("value").cast("int"))).alias("versions"),
            kind.alias("kind"),
        )
        .filter(F.col("versions") > 1)
    )


def stale_payer_names(remittances: DataFrame) -> DataFrame:
    """Find payers whose ``payer_name`` in ``dim_payer`` differs from their ``latest_dated_name``.

    This happens because a remittance without a parseable timestamp sorts as the latest. The stale
    name persists: no later delivery with a valid timestamp can overwrite it.
    """
    undated_name = F.when(F.col("has_undated"), F.col("payer_name"))
    dated_name = F.when(
        F.col("last_dated").isNotNull(), F.struct("last_dated", "payer_name")
    )
    return (
        aggregate_payer_name_usage(remittances)
        .groupBy("dim_payer_id")
        .agg(
            F.max(undated_name).alias("payer_name"),
            F.max(dated_name)["payer_name"].alias("latest_dated_name"),
            F.max("last_dated").alias("latest_time"),
        )
        .filter(F.col("payer_name") != F.col("latest_dated_name"))
    )
