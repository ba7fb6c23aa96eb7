"""Daily monitoring metrics for incoming claims and remittances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimhouse.functions.dates import to_calendar_date
from claimhouse.functions.money import SUBTOTAL_TYPE, total
from claimhouse.model.details import with_remittance_time
from claimhouse.sources.namespace import Namespace
from claimhouse.streaming.sinks import StreamJob, build_upsert_job

LATE_AFTER_DAYS = 30

# Metric name -> claim header column whose nulls it counts.
_MONITORED_COLUMNS = {
    "missing_claimid": "claimid",
    "missing_provider": "providerid",
    "missing_patient": "patient_key",
    "missing_date": "billeddate",
}


def daily_payments(remittances: DataFrame, target: Namespace) -> StreamJob:
    """Maintain remittance counts and amounts per payer and day, based on event time."""
    totals = (
        with_remittance_time(remittances)
        .groupBy(to_calendar_date("modified_at").alias("paid_day"), "eobpayerid")
        .agg(
            F.count("*").alias("remittances"),
            total("paidamount", SUBTOTAL_TYPE).alias("paid"),
            total("totaladjustmentamount", SUBTOTAL_TYPE).alias("adjusted"),
        )
    )
    return build_upsert_job(
        totals, target, "daily_payments", ["paid_day", "eobpayerid"]
    )


def import_quality(
    claims: DataFrame, target: Namespace, late_after_days: int = LATE_AFTER_DAYS
) -> StreamJob:
    """Maintain counts of claim headers, missing keys and late arrivals per import date."""
    is_late = F.datediff("importdate", to_calendar_date("billeddate")) > late_after_days
    counts = claims.groupBy("importdate").agg(
        F.count("*").alias("header_rows"),
        *(
            F.count_if(F.isnull(column)).alias(name)
            for name, column in _MONITORED_COLUMNS.items()
        ),
        F.count_if(is_late).alias("late_rows"),
    )
    return build_upsert_job(counts, target, "import_quality", ["importdate"])
