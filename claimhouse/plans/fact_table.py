"""Fact table storage, and the state tables used to find the rows affected by a delivery.

The fact table has no claim id column. Instead, each load assigns contiguous fact ids to a claim's
new rows, so a single id range per claim and load maps the claim to any number of fact rows.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimhouse.functions.dates import in_year
from claimhouse.functions.defaults import UNKNOWN_ID
from claimhouse.model.dimensions import DIM_DATE
from claimhouse.model.fact import (
    FACILITY_ROW_COUNT,
    FACT_TABLE,
    FACT_ID,
    TOTAL_COLUMNS,
    count_facility_rows,
)
from claimhouse.operators.combine import union_all
from claimhouse.operators.skew import join_small_table
from claimhouse.operators.weights import ROW_WEIGHT, split_into_chunks
from claimhouse.runtime.scratch import materialize
from claimhouse.runtime.session import run_concurrently
from claimhouse.sources.layout import BULK_LAYOUT, TableLayout
from claimhouse.sources.namespace import Namespace

ID_RANGES_TABLE = "state_fact_id_ranges"
_MISSING_FACILITY_TABLE = "state_facts_without_facility"
_PARTITIONED_YEARS_KEY = "fact_years_with_a_partition"

# Mistyped dates produce many sparse years. These share one partition with the undated facts;
# otherwise each year would add a small file to every bucket.
_OTHER_YEARS_PARTITION = 0
_MIN_SHARE_OF_BILLED_DAYS = 0.1

_IDS_PER_CHUNK = 4096


def store_fact(warehouse: Namespace, facts: DataFrame, *, refreshable: bool) -> None:
    """Overwrite the fact table, partitioned by billed year.

    If ``refreshable``, also bucket it by fact id, which is unaffected by key skew.
    """
    warehouse.replace(
        FACT_TABLE, facts, _get_fact_layout(warehouse, refreshable=refreshable)
    )


def upsert_fact(warehouse: Namespace, facts: DataFrame, last_stored_id: int) -> None:
    """Upsert rows into the fact table in one pass, leaving it bucketed by id.

    Rows with an id above ``last_stored_id`` are inserted. The rest update the matching row's
    totals, and its ``facility_id`` if the new value is not null.
    """
    facts = materialize(facts, dictionaries=False)
    is_new = F.col(FACT_ID) > last_stored_id
    new_values = F.struct("facility_id", *TOTAL_COLUMNS).alias("new")
    assignments = {name: F.col(f"new.{name}") for name in TOTAL_COLUMNS}
    assignments["facility_id"] = F.coalesce("new.facility_id", "facility_id")
    updates = facts.filter(~is_new).select(FACT_ID, new_values)
    inserts = facts.filter(is_new)
    warehouse.amend(
        FACT_TABLE,
        updates,
        assignments,
        inserts,
        _get_fact_layout(warehouse, refreshable=True),
    )


def read_facts_for_year(warehouse: Namespace, year: int) -> DataFrame:
    """Read the facts billed in ``year``, scanning only the partition that contains them."""
    partition = (
        year
        if year in warehouse.note(_PARTITIONED_YEARS_KEY)
        else _OTHER_YEARS_PARTITION
    )
    return warehouse.read(FACT_TABLE, billed_year=partition).filter(
        in_year(F.col("billed_date"), year)
    )


def record_origins(warehouse: Namespace, origins: DataFrame) -> None:
    """Record a load's new fact id range for each claim, and the facts still missing a facility."""
    id_ranges = (
        origins.dropna(subset="claimid")
        .groupBy("claimid")
        .agg(F.min(FACT_ID).alias("first_id"), F.count("*").alias(ROW_WEIGHT))
    )
    unmatched_facts = origins.filter(
        F.col("providerid").isNotNull() & (F.col("facility_id") == UNKNOWN_ID)
    )
    bucketed_layout = BULK_LAYOUT.bucketed_by("claimid", warehouse.spark)
    tasks = [
        partial(warehouse.append, ID_RANGES_TABLE, id_ranges, bucketed_layout),
        partial(
            warehouse.append,
            _MISSING_FACILITY_TABLE,
            unmatched_facts[FACT_ID, "claimid", "providerid"],
        ),
    ]
    run_concurrently(warehouse.spark, tasks)


def find_affected_facts(
    warehouse: Namespace, claim_ids: DataFrame, new_facilities: DataFrame
) -> DataFrame:
    """Return the id and ``claimid`` of each existing fact for the given claims or new facilities.

    Facts matched to a late-arriving facility also get its id and ``FACILITY_ROW_COUNT``.
    """
    facility_counts = count_facility_rows(new_facilities)
    matched_facts = join_small_table(
        warehouse.read(_MISSING_FACILITY_TABLE), facility_counts, "providerid", "inner"
    )
    agg_exprs = (
        F.max(name).alias(name)
        for name in ("claimid", "providerid", FACILITY_ROW_COUNT)
    )
    fact_ids = (
        union_all([matched_facts, _get_fact_ids_for_claims(warehouse, claim_ids)])
        .groupBy(FACT_ID)
        .agg(*agg_exprs)
    )
    return materialize(fact_ids, dictionaries=False).withColumn(
        "facility_id", F.col("providerid")
    )


def further_copies(
    warehouse: Namespace, affected: DataFrame, new_facilities: DataFrame
) -> DataFrame:
    """Return the weighted headers to insert for the join fan-out of late-arriving facilities.

    A facility with N dimension rows adds N - 1 copies of each fact that was missing that facility.
    """
    has_multiple_rows = F.col(FACILITY_ROW_COUNT) > 1
    duplicate_facilities = count_facility_rows(new_facilities).filter(has_multiple_rows)
    provider_ids = duplicate_facilities.select(F.col("providerid").alias("provider_id"))
    existing_facts = warehouse.read(FACT_TABLE).drop("facility_id", *TOTAL_COLUMNS)
    matched_facts = join_small_table(
        existing_facts, provider_ids, "provider_id", "inner"
    )
    headers = matched_facts.join(affected.filter(has_multiple_rows), FACT_ID).drop(
        FACT_ID
    )
    return materialize(headers.withColumn(ROW_WEIGHT, F.col(FACILITY_ROW_COUNT) - 1))


def _get_fact_layout(warehouse: Namespace, *, refreshable: bool) -> TableLayout:
    layout = replace(BULK_LAYOUT, partitions=_choose_partitions(warehouse))
    return layout.bucketed_by(FACT_ID, warehouse.spark) if refreshable else layout


def _choose_partitions(warehouse: Namespace) -> dict[str, str]:
    """Record which years get their own partition and return the partition expression.

    A year qualifies if it has enough billed days relative to the year with the most.
    """
    days_per_year = dict(
        warehouse.read(DIM_DATE).coalesce(1).groupBy("year").count().collect()
    )
    min_days = _MIN_SHARE_OF_BILLED_DAYS * max(days_per_year.values(), default=0)
    years = sorted(year for year, count in days_per_year.items() if count >= min_days)
    warehouse.set_note(_PARTITIONED_YEARS_KEY, years)
    has_partition = f"year(billed_date) IN ({', '.join(map(str, [_OTHER_YEARS_PARTITION, *years]))})"
    return {
        "billed_year": f"if({has_partition}, year(billed_date), {_OTHER_YEARS_PARTITION})"
    }


def _get_fact_ids_for_claims(warehouse: Namespace, claim_ids: DataFrame) -> DataFrame:
    chunks = split_into_chunks(
        warehouse.read(ID_RANGES_TABLE, only=claim_ids), "run", _IDS_PER_CHUNK
    )
    start_id = F.col("first_id") + F.col("run").cast("long") * _IDS_PER_CHUNK
    fact_ids = F.explode(F.sequence(start_id, start_id + F.col(ROW_WEIGHT) - 1)).alias(
        FACT_ID
    )
    return chunks.repartition("claimid", "run").select("claimid", fact_ids)
