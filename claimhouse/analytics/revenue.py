"""Revenue analytics: billed and paid amounts, receivables and payment lag."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimhouse.functions.dates import month_start
from claimhouse.functions.defaults import or_zero
from claimhouse.functions.money import GRAND_TOTAL_TYPE, safe_divide, total
from claimhouse.functions.units import try_cast_units, widen_for_sum
from claimhouse.model.details import with_remittance_time
from claimhouse.model.ledger import current_claims
from claimhouse.operators.combine import union_all

REPORT_DATE = date(2023, 12, 31)

# Inclusive upper bound, in days, of each aging bucket except the last, which is open-ended.
AGING_BUCKET_LIMITS = (30, 60, 90, 180)


def ledger_totals() -> list[Column]:
    """Return aggregate expressions for the claim count and billed, paid and adjusted totals."""
    return [
        F.count("*").alias("claims"),
        total("totalcharges").alias("billed"),
        total("paid").alias("paid"),
        total("adjusted").alias("adjusted"),
    ]


def compute_monthly_amounts(ledger: DataFrame) -> DataFrame:
    """Aggregate billed, expected, paid, adjusted and outstanding amounts by billing month."""
    billed, paid = F.col("billed"), F.col("paid")
    return (
        ledger.groupBy(month_start("billed_date").alias("billed_month"))
        .agg(*ledger_totals(), total("estamtdue").alias("expected"))
        .select("billed_month", "claims", "billed", "expected", "paid", "adjusted")
        .withColumn("unsettled", billed - paid - F.col("adjusted"))
        .withColumn("paid_ratio", safe_divide(paid, billed))
    )


def cube(ledger: DataFrame) -> DataFrame:
    """Aggregate the ledger by year, region and payer, including all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: 4 for year, 2 for region, 1 for payer.
    Pre-aggregating at the finest grain avoids expanding every claim into eight grouping sets.
    """
    dimensions = ("billed_year", "region", "payer_id")
    measures = ("claims", "units", "billed", "paid", "adjusted")
    return (
        ledger.withColumn("billed_year", F.year("billed_date"))
        .groupBy(*dimensions)
        .agg(
            *ledger_totals(),
            or_zero(F.sum(widen_for_sum("total_units"))).alias("units"),
        )
        .cube(*dimensions)
        .agg(
            F.grouping_id().cast("int").alias("rolled_up"),
            *(F.sum(m).alias(m) for m in measures),
        )
        .select("rolled_up", *dimensions, *measures)
        .withColumn("units", try_cast_units(F.col("units")))
    )


def compute_receivables_aging(
    ledger: DataFrame, report_date: date = REPORT_DATE
) -> DataFrame:
    """Aggregate open claims billed on or before ``report_date`` by hospital and aging bucket."""
    age_days = F.datediff(F.lit(report_date), "billed_date")
    balance = F.col("totalcharges") - F.col("paid") - F.col("adjusted")
    return (
        ledger.filter((F.col("billed_date") <= report_date) & (balance > 0))
        .groupBy("providerid", _aging_bucket(age_days).alias("age_band"))
        .agg(F.count("*").alias("open_claims"), total(balance).alias("balance"))
    )


def receivables_rollforward(claims: DataFrame, remittances: DataFrame) -> DataFrame:
    """Roll each hospital's receivables forward by month, from opening to closing balance.

    Claims are posted in their billing month. Remittances are posted in the month of their
    timestamp, or the billing month if it is unparseable. Months with no activity between a
    hospital's first and last postings are filled in. Window size is bounded by the month count.
    """
    month = F.col("book_month")
    amount_cols = ("billed", "paid", "adjusted")
    month_window = Window.partitionBy("providerid").orderBy(month)
    months_to_next = F.months_between(F.lead(month).over(month_window), month).cast(
        "int"
    )
    net_change = F.col("billed") - F.col("paid") - F.col("adjusted")
    monthly_totals = (
        _build_ledger_entries(claims, remittances)
        .groupBy("providerid", month)
        .agg(*(total(name).alias(name) for name in amount_cols))
        .withColumn("closing_balance", F.sum(net_change).over(month_window))
        .withColumn("months", F.coalesce(months_to_next, F.lit(1)))
    )
    is_posting_month = F.col("later") == 0
    amounts = {
        c: F.when(is_posting_month, F.col(c)).otherwise(0).cast(GRAND_TOTAL_TYPE)
        for c in amount_cols
    }
    return (
        monthly_totals.withColumn(
            "later", F.explode(F.sequence(F.lit(0), F.col("months") - 1))
        )
        .withColumns({"book_month": F.add_months(month, "later"), **amounts})
        .withColumn("opening_balance", F.col("closing_balance") - net_change)
        .select("providerid", month, "opening_balance", *amount_cols, "closing_balance")
    )


def payment_lag_triangle(claims: DataFrame, remittances: DataFrame) -> DataFrame:
    """Compute incremental and cumulative payments by billing month and lag in months."""
    paid_by_month = (
        with_remittance_time(remittances)
        .groupBy("claimid", month_start("modified_at").alias("paid_month"))
        .agg(F.sum("paidamount").alias("paid"))
        .filter(F.col("paid_month").isNotNull())
    )
    billed_claims = current_claims(claims, []).withColumn(
        "billed_month", month_start("billed_date")
    )
    lag = F.months_between("paid_month", "billed_month").cast("int").alias("lag_months")
    cumulative_window = Window.partitionBy("billed_month").orderBy("lag_months")
    return (
        paid_by_month.join(
            billed_claims.filter(F.col("billed_month").isNotNull()), "claimid"
        )
        .groupBy("billed_month", lag)
        .agg(total("paid").alias("paid"))
        .withColumn("cumulative_paid", F.sum("paid").over(cumulative_window))
    )


def _build_ledger_entries(claims: DataFrame, remittances: DataFrame) -> DataFrame:
    billing_entries = (
        current_claims(claims, ["providerid", "totalcharges"])
        .filter(F.col("billed_date").isNotNull())
        .withColumn("book_month", month_start("billed_date"))
        .select(
            "claimid", "providerid", "book_month", F.col("totalcharges").alias("billed")
        )
    )
    remittance_entries = (
        with_remittance_time(remittances)
        .groupBy("claimid", month_start("modified_at").alias("own_month"))
        .agg(
            F.sum("paidamount").alias("paid"),
            F.sum("totaladjustmentamount").alias("adjusted"),
        )
        .join(billing_entries.drop("billed"), "claimid")
        .withColumn("book_month", F.coalesce("own_month", "book_month"))
    )
    return union_all([billing_entries, remittance_entries])


def _aging_bucket(age_days: Column) -> Column:
    starts = (0, *(limit + 1 for limit in AGING_BUCKET_LIMITS))
    buckets = [
        F.when(age_days <= end, f"{start}-{end}")
        for start, end in zip(starts, AGING_BUCKET_LIMITS)
    ]
    return F.coalesce(*buckets, F.lit(f"{starts[-1]}+"))
