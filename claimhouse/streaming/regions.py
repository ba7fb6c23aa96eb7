"""Billed charges per region, updated as corrections change a claim's region or amount."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimhouse.functions.defaults import UNKNOWN
from claimhouse.functions.money import AMOUNT_TYPE, SUBTOTAL_TYPE, total
from claimhouse.model.dimensions import HEADER_TIME_COLUMNS
from claimhouse.model.ledger import get_tiebreaker_columns, with_facility
from claimhouse.operators.combine import union_all
from claimhouse.operators.latest import get_latest_rows
from claimhouse.sources.namespace import Namespace
from claimhouse.streaming.sinks import StreamJob, build_merge_job

_TOTALS_TABLE = "charges_by_region"
_COUNTED_CLAIMS_TABLE = "state_counted_claims"

_HEADER_VALUE_COLUMNS = get_tiebreaker_columns(["providerid", "totalcharges"])
_HEADER_COLUMNS = ("claimid", *HEADER_TIME_COLUMNS, *_HEADER_VALUE_COLUMNS)
_CONTRIBUTION_SCHEMA = f"struct<region: string, totalcharges: {AMOUNT_TYPE}>"


def charges_by_region(
    claims: DataFrame, facilities: DataFrame, target: Namespace
) -> StreamJob:
    """Maintain claim counts and charges per known region, using each claim's latest header.

    Each claim is stored with the region and amount it contributes. A micro-batch retracts its claims'
    previous contributions and adds the new ones, so the totals never need a full recomputation.
    """

    def merge_batch(headers: DataFrame) -> None:
        versions = headers.withColumn(
            "withdrawn", F.lit(None).cast(_CONTRIBUTION_SCHEMA)
        )
        if _COUNTED_CLAIMS_TABLE in target:
            affected_ids = headers.select("claimid").distinct()
            existing = target.read(_COUNTED_CLAIMS_TABLE, only=affected_ids)
            previous_contribution = F.struct("region", "totalcharges").alias(
                "withdrawn"
            )
            versions = versions.unionByName(
                existing.select(*_HEADER_COLUMNS, previous_contribution)
            )
        latest = get_latest_rows(
            versions,
            ["claimid"],
            HEADER_TIME_COLUMNS,
            _HEADER_VALUE_COLUMNS,
            withdrawn=F.max("withdrawn"),
        )
        upserted = target.upsert(
            _COUNTED_CLAIMS_TABLE, with_facility(latest, facilities), ["claimid"]
        )
        deltas = [
            _signed_contributions(upserted, 1),
            _signed_contributions(upserted.select("withdrawn.*"), -1),
        ]
        previous_totals = (
            [target.read(_TOTALS_TABLE)] if _TOTALS_TABLE in target else []
        )
        target.replace(
            _TOTALS_TABLE, _aggregate_by_region(union_all([*previous_totals, *deltas]))
        )

    return build_merge_job(
        claims.select(*_HEADER_COLUMNS).dropna(subset="claimid"),
        target,
        _TOTALS_TABLE,
        merge_batch,
    )


def _signed_contributions(claims: DataFrame, sign: int) -> DataFrame:
    charges = (F.col("totalcharges") * sign).alias("total_charges")
    return claims.select("region", F.lit(sign).alias("claims"), charges)


def _aggregate_by_region(contributions: DataFrame) -> DataFrame:
    return (
        contributions.filter(F.col("region") != UNKNOWN)
        .groupBy("region")
        .agg(
            F.sum("claims").alias("claims"),
            total("total_charges", SUBTOTAL_TYPE).alias("total_charges"),
        )
        .filter(F.col("claims") > 0)
    )
