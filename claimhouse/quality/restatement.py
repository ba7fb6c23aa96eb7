"""Measure how a new delivery restates previously reported monthly totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimhouse.functions.dates import to_calendar_date, month_start
from claimhouse.functions.money import total
from claimhouse.model.dimensions import HEADER_TIME_COLUMNS
from claimhouse.model.ledger import get_tiebreaker_columns
from claimhouse.operators.combine import union_all
from claimhouse.operators.latest import version_struct
from claimhouse.sources.delivery import Delivery

_SIDES = ("before", "after")
_MEASURES = ("claims", "billed", "paid")


def restated_months(reported: Delivery, delivery: Delivery) -> DataFrame:
    """Return the billing months whose ledger totals change, with before and after values.

    Both ledgers are computed in one conditional aggregation per table, where the "before" side
    excludes the delivery's rows.
    """
    side_filters = {"before": F.col("reported"), "after": F.lit(True)}
    header = version_struct(
        HEADER_TIME_COLUMNS, get_tiebreaker_columns(["totalcharges"])
    )
    headers = (
        _union_reported_and_delivered(reported.claims, delivery.claims)
        .groupBy("claimid")
        .agg(
            *(
                F.max(F.when(side_filters[s], header)).alias(f"header_{s}")
                for s in _SIDES
            )
        )
    )
    paid = F.col("paidamount")
    payments = (
        _union_reported_and_delivered(reported.remittances, delivery.remittances)
        .groupBy("claimid")
        .agg(*(F.sum(F.when(side_filters[s], paid)).alias(f"paid_{s}") for s in _SIDES))
    )
    monthly_totals = (
        headers.join(payments, "claimid", "left")
        .select(F.inline(F.array(*map(_ledger_entry, _SIDES))))
        .filter(F.col("billed_month").isNotNull())
        .groupBy("billed_month")
        .agg(
            *(
                _measure_for_side(measure, side)
                for measure in _MEASURES
                for side in _SIDES
            )
        )
    )
    before, after = (
        F.array(*(f"{measure}_{s}" for measure in _MEASURES)) for s in _SIDES
    )
    return monthly_totals.filter((F.col("claims_before") > 0) & (before != after))


def _union_reported_and_delivered(
    reported: DataFrame, delivered: DataFrame
) -> DataFrame:
    combined_df = union_all([reported.withColumn("reported", F.lit(True)), delivered])
    return combined_df.filter(F.col("claimid").isNotNull())


def _ledger_entry(side: str) -> Column:
    return F.struct(
        F.lit(side).alias("side"),
        month_start(to_calendar_date(f"header_{side}.billeddate")).alias(
            "billed_month"
        ),
        F.col(f"header_{side}.totalcharges").alias("billed"),
        F.col(f"paid_{side}").alias("paid"),
    )


def _measure_for_side(measure: str, side: str) -> Column:
    matches_side = F.col("side") == side
    agg_expr = (
        F.count_if(matches_side)
        if measure == "claims"
        else total(F.when(matches_side, F.col(measure)))
    )
    return agg_expr.alias(f"{measure}_{side}")
