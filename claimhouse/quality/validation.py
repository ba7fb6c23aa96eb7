"""Post-load validation checks. ``fact`` may be the stored fact table or weighted facts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimhouse.functions.defaults import UNKNOWN_ID, UNKNOWN, or_zero
from claimhouse.operators.combine import combine_summaries
from claimhouse.operators.weights import copies
from claimhouse.quality.keys import find_duplicate_keys

# The fact table's audited foreign keys and the sentinel value that marks each as missing.
MISSING_KEY_SENTINELS = {
    "provider": UNKNOWN_ID,
    "patient": UNKNOWN,
    "payer": UNKNOWN,
    "date": UNKNOWN_ID,
}


def validate_load(
    claims: DataFrame, fact: DataFrame, dim_provider: DataFrame, dim_payer: DataFrame
) -> DataFrame:
    """Return one row with all validation metrics for a load."""
    return combine_summaries(
        _count_duplicate_keys(dim_provider, "provider"),
        _count_duplicate_keys(dim_payer, "payer"),
        audit_source(claims),
        audit_fact(fact),
    ).select(
        "duplicate_provider_keys",
        "duplicate_payer_keys",
        "staging_claims",
        "fact_rows",
        *(f"missing_{name}" for name in MISSING_KEY_SENTINELS),
        "source_missing_date",
    )


def audit_source(claims: DataFrame) -> DataFrame:
    """Count distinct claims and headers with no billing date (the latter is null if no rows)."""
    return claims.agg(
        F.count_distinct("claimid").alias("staging_claims"),
        _weighted_count_if(claims, F.col("billeddate").isNull()).alias(
            "source_missing_date"
        ),
    )


def audit_fact(fact: DataFrame) -> DataFrame:
    """Count fact rows and rows missing each audited key (the latter are null if no rows)."""
    return fact.agg(
        or_zero(F.sum(copies(fact))).alias("fact_rows"),
        *(
            _weighted_count_if(fact, F.col(f"{name}_id") == sentinel).alias(
                f"missing_{name}"
            )
            for name, sentinel in MISSING_KEY_SENTINELS.items()
        ),
    )


def describe_failed_checks(checks: Mapping[str, int | None]) -> list[str]:
    """Return a message for each failed check in a ``validate_load`` result row."""
    failures = [
        f"{checks[f'duplicate_{name}_keys']} {name} ids occur more than once"
        for name in ("provider", "payer")
        if checks[f"duplicate_{name}_keys"]
    ]
    if checks["fact_rows"] != checks["staging_claims"]:
        failures.append(
            f"{checks['staging_claims']} claims gave {checks['fact_rows']} fact rows"
        )
    failures += [
        f"{checks[f'missing_{name}']} fact rows have no {name}"
        for name in MISSING_KEY_SENTINELS
        if checks[f"missing_{name}"]
    ]
    undated_headers = checks["source_missing_date"]
    undated_facts = checks["missing_date"]
    if undated_headers != undated_facts:
        failures.append(
            f"{undated_headers} undated headers gave {undated_facts} undated fact rows"
        )
    return failures


def _count_duplicate_keys(dimension: DataFrame, name: str) -> DataFrame:
    duplicate_keys = find_duplicate_keys(dimension, f"dim_{name}_id")
    return duplicate_keys.agg(F.count("*").alias(f"duplicate_{name}_keys"))


def _weighted_count_if(df: DataFrame, condition: Column) -> Column:
    return F.sum(F.when(condition, copies(df)).otherwise(0))
