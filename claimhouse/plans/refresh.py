"""Incremental load: merge one delivery into an existing warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from claimhouse.model.dimensions import DIM_DATE, DIM_FACILITY, DIM_PATIENT, DIMENSIONS
from claimhouse.model.fact import (
    finalize_facts,
    build_fact_id_mapping,
    assign_fact_ids,
    build_weighted_headers,
)
from claimhouse.model.rules import Rules
from claimhouse.operators.combine import union_all
from claimhouse.plans.claim_totals import (
    ClaimTotals,
    add_to_totals,
    delivered_claim_ids,
    store_totals,
)
from claimhouse.plans.deliveries import apply_once
from claimhouse.plans.dimension_tables import (
    get_existing_patients,
    merge_into_dimension,
    get_duplicate_patients,
    store_state,
)
from claimhouse.plans.fact_table import (
    ID_RANGES_TABLE,
    find_affected_facts,
    further_copies,
    record_origins,
    upsert_fact,
)
from claimhouse.plans.rebuild import (
    FINISHED_KEY,
    LAST_FACT_ID_KEY,
    LOAD_KEY,
    publish_star_schema,
)
from claimhouse.runtime.scratch import materialize
from claimhouse.runtime.session import run_concurrently
from claimhouse.sources.delivery import Delivery
from claimhouse.sources.namespace import Namespace
from claimhouse.sources.schemas import SOURCE_COLUMNS


def refresh_warehouse(
    warehouse: Namespace,
    delivery: Delivery,
    delivery_id: str | None = None,
    *,
    built_from: Delivery | None = None,
    database: str | None = None,
) -> bool:
    """Merge a delivery into the dimension and fact tables; return False if already applied.

    Only new or affected fact rows are computed and shuffled. The rest are copied bucket by bucket
    and keep their ids, so reading the result is a plain scan. ``delivery_id`` defaults to a
    fingerprint of the delivery's rows.

    If the warehouse has only the six star schema tables, the first refresh requires its original
    sources as ``built_from`` and shuffles the fact table into buckets. Tables are published to
    ``database``, which defaults to the database the warehouse was last published to.
    """
    if not warehouse.note(FINISHED_KEY):
        raise ValueError(
            f"{warehouse.location} is not refreshable before a full load has finished"
        )
    loaded_version = warehouse.note(LOAD_KEY)["sources"]
    if loaded_version and delivery.file_version() == loaded_version:
        raise ValueError(
            "The delivery consists of the files that the warehouse was built from"
        )
    rules = Rules(**warehouse.note(LOAD_KEY)["rules"])
    if ID_RANGES_TABLE not in warehouse:
        if built_from is None or built_from.file_version() != loaded_version:
            raise ValueError(
                f"{warehouse.location} needs its own sources to become refreshable"
            )
        _initialize_refresh_state(warehouse, built_from, rules)
    delivery_id = delivery_id or delivery.fingerprint(*SOURCE_COLUMNS)
    applied = apply_once(
        warehouse, delivery_id, partial(_merge_delivery, warehouse, delivery, rules)
    )
    publish_star_schema(warehouse, database)
    return applied


def _initialize_refresh_state(
    warehouse: Namespace, sources: Delivery, rules: Rules
) -> None:
    """Write the state for incremental loads. The fact table is bucketed on its next write."""
    store_dimension_state = partial(
        store_state, warehouse, sources=sources, rules=rules
    )

    def store_patient_state_and_id_mapping() -> None:
        store_dimension_state(DIM_PATIENT)
        headers = _build_headers(
            warehouse, sources.claims, get_duplicate_patients(warehouse)
        )
        record_origins(warehouse, build_fact_id_mapping(headers))

    steps = [
        store_patient_state_and_id_mapping,
        partial(store_totals, warehouse, sources, rules),
        *(
            partial(store_dimension_state, name)
            for name in DIMENSIONS
            if name != DIM_PATIENT
        ),
    ]
    with warehouse.transaction():
        run_concurrently(warehouse.spark, steps)


def _merge_delivery(warehouse: Namespace, delivery: Delivery, rules: Rules) -> None:
    spark = warehouse.spark
    last_id = warehouse.note(LAST_FACT_ID_KEY)
    merge_dimension = partial(
        merge_into_dimension, warehouse, delivery=delivery, rules=rules
    )

    def merge_patients() -> DataFrame:
        merge_dimension(DIM_PATIENT)
        return get_existing_patients(warehouse, delivery.claims)

    steps = [
        partial(_merge_facilities_and_totals, warehouse, delivery, rules),
        merge_patients,
        *(
            partial(merge_dimension, name)
            for name in DIMENSIONS
            if name not in (DIM_FACILITY, DIM_PATIENT)
        ),
    ]
    (affected_facts, totals, fan_out_headers), patients, *_ = run_concurrently(
        spark, steps
    )

    headers = _build_headers(warehouse, delivery.claims, patients).unionByName(
        fan_out_headers
    )
    new_facts, new_fact_count = assign_fact_ids(headers, last_id + 1)
    warehouse.set_note(LAST_FACT_ID_KEY, last_id + new_fact_count)

    def write_facts() -> None:
        upsert_fact(
            warehouse,
            finalize_facts(union_all([new_facts, affected_facts]), *totals),
            last_id,
        )

    run_concurrently(
        spark, [write_facts, partial(record_origins, warehouse, new_facts)]
    )


def _merge_facilities_and_totals(
    warehouse: Namespace, delivery: Delivery, rules: Rules
) -> tuple[DataFrame, ClaimTotals, DataFrame]:
    """Merge facilities and claim totals; return the affected facts, totals and new fan-out rows."""
    spark = warehouse.spark
    merge_facilities = partial(
        merge_into_dimension, warehouse, DIM_FACILITY, delivery, rules
    )
    new_facilities, incoming_ids = run_concurrently(
        spark, [merge_facilities, partial(delivered_claim_ids, delivery)]
    )
    affected_facts = find_affected_facts(warehouse, incoming_ids, new_facilities)
    claim_ids = materialize(
        union_all([incoming_ids, affected_facts.select("claimid")]).distinct()
    )
    steps = [
        partial(add_to_totals, warehouse, delivery, claim_ids, rules),
        partial(further_copies, warehouse, affected_facts, new_facilities),
    ]
    return affected_facts, *run_concurrently(spark, steps)


def _build_headers(
    warehouse: Namespace, claims: DataFrame, patients: DataFrame
) -> DataFrame:
    facilities, dates = map(warehouse.read, (DIM_FACILITY, DIM_DATE))
    return build_weighted_headers(claims, facilities, patients, dates)
