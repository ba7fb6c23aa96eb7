"""Dimension table writes and slowly changing dimension (SCD) merges.

Dates, facilities and patients are SCD type 0: existing ids never change, and new ids are appended.
Providers and payers are SCD type 1: the latest values overwrite the old ones. Each type 1 dimension
has a ``state_`` table with the timestamps of its source rows, used to determine the latest version.
The patient dimension grows with claim volume; its state table holds the row count per id and is
bucketed by id. Merges are idempotent for both SCD types.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimhouse.functions.defaults import or_zero, typed_defaults
from claimhouse.model import dimensions
from claimhouse.model.dimensions import DIM_DATE, DIM_PATIENT, DIM_PAYER, DIM_PROVIDER
from claimhouse.model.rules import DEFAULT_RULES, Rules
from claimhouse.operators.changes import upsert_latest, find_new_rows, update_where
from claimhouse.operators.combine import combine_summaries
from claimhouse.operators.skew import find_hot_keys
from claimhouse.operators.weights import ROW_WEIGHT
from claimhouse.runtime.scratch import materialize
from claimhouse.sources.delivery import Delivery
from claimhouse.sources.layout import BULK_LAYOUT, DEFAULT_LAYOUT
from claimhouse.sources.namespace import Namespace

_SCD1_TIME_COLUMNS = {
    DIM_PROVIDER: dimensions.HEADER_TIME_COLUMNS,
    DIM_PAYER: dimensions.REMITTANCE_TIME_COLUMNS,
}


def store_dimension(
    warehouse: Namespace,
    name: str,
    sources: Delivery,
    rules: Rules = DEFAULT_RULES,
    *,
    refreshable: bool = False,
) -> DataFrame:
    """Build and overwrite a dimension. If ``refreshable``, also write any state table it needs."""
    if refreshable and name in _SCD1_TIME_COLUMNS:
        return _store_versions(warehouse, name, _build_versions(name, sources, rules))
    warehouse.drop(_state_table_name(name))
    layout = BULK_LAYOUT if name == DIM_PATIENT else DEFAULT_LAYOUT
    stored_df = warehouse.replace(
        name, dimensions.build_dimension(name, sources, rules), layout
    )
    if refreshable:
        store_state(warehouse, name, sources, rules)
    return stored_df


def store_state(
    warehouse: Namespace, name: str, sources: Delivery, rules: Rules
) -> None:
    """Write the state table, if one is needed, for a dimension already built from ``sources``."""
    if name in _SCD1_TIME_COLUMNS:
        warehouse.replace(
            _state_table_name(name), _build_versions(name, sources, rules)
        )
    elif name == DIM_PATIENT:
        _append_patient_row_counts(warehouse, warehouse.read(name))


def get_existing_patients(warehouse: Namespace, claims: DataFrame) -> DataFrame:
    """Return the existing patient ids referenced by ``claims``, weighted by dimension row count.

    The null id is always included if the dimension has one.
    """
    state_table = _state_table_name(DIM_PATIENT)
    key = dimensions.id_column(DIM_PATIENT)
    patient_ids = claims.select(F.col("patient_key").alias(key)).distinct()
    null_id_df = warehouse.read(state_table).filter(F.isnull(key))
    return materialize(warehouse.read(state_table, only=patient_ids).union(null_id_df))


def get_duplicate_patients(warehouse: Namespace) -> DataFrame:
    """Return the patient ids that have multiple dimension rows, weighted by row count."""
    return warehouse.read(_state_table_name(DIM_PATIENT)).filter(F.col(ROW_WEIGHT) > 1)


def merge_into_dimension(
    warehouse: Namespace, name: str, delivery: Delivery, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Merge a delivery into a stored dimension and return the rows that were written."""
    if name not in _SCD1_TIME_COLUMNS:
        inserted_df = warehouse.append(
            name, _find_new_dimension_rows(name, warehouse, delivery, rules)
        )
        if name == DIM_PATIENT:
            _append_patient_row_counts(warehouse, inserted_df)
        return inserted_df
    latest_versions = upsert_latest(
        warehouse.read(_state_table_name(name)),
        _build_versions(name, delivery, rules),
        dimensions.id_column(name),
        _SCD1_TIME_COLUMNS[name],
        rules.nulls_latest,
    )
    return _store_versions(warehouse, name, latest_versions)


def fill_nulls_with_defaults(
    namespace: Namespace, table: str, defaults: Mapping[str, object]
) -> DataFrame:
    """Fill a stored table's nulls with defaults in one rewrite and return per-column counts."""
    original_df = updated_df = namespace.read(table)
    fill_values = typed_defaults(original_df, defaults)
    for column, value in fill_values.items():
        updated_df = update_where(updated_df, F.col(column).isNull(), {column: value})
    stored_df = namespace.replace(table, updated_df)

    null_counts = F.array(
        *(F.count_if(F.col(column).isNull()) for column in fill_values)
    )
    default_counts = F.array(
        *(F.count_if(F.col(column) == value) for column, value in fill_values.items())
    )
    summary_df = combine_summaries(
        original_df.agg(
            F.lit(list(fill_values)).alias("column_name"),
            null_counts.alias("rows_updated"),
        ),
        stored_df.agg(
            default_counts.alias("rows_with_default"), F.count("*").alias("table_rows")
        ),
    )
    column_stats = F.arrays_zip("column_name", "rows_updated", "rows_with_default")
    return summary_df.select(F.inline(column_stats), "table_rows")


def _find_new_dimension_rows(
    name: str, warehouse: Namespace, delivery: Delivery, rules: Rules
) -> DataFrame:
    existing_df = warehouse.read(name)
    key = dimensions.id_column(name)
    if name == DIM_DATE:
        new_dates = find_new_rows(
            existing_df, dimensions.get_billed_dates(delivery.claims), "full_date"
        )
        max_id = existing_df.agg(or_zero(F.max("dim_date_id"))).scalar()
        return dimensions.build_date_rows(new_dates, after=max_id)
    incoming_df = dimensions.build_dimension(name, delivery, rules)
    if name != DIM_PATIENT:
        return find_new_rows(existing_df, incoming_df, key)
    existing_patients = get_existing_patients(warehouse, delivery.claims)
    return find_new_rows(
        existing_patients,
        incoming_df,
        key,
        find_hot_keys(delivery.claims, "patient_key"),
    )


def _append_patient_row_counts(warehouse: Namespace, new_patients: DataFrame) -> None:
    key = dimensions.id_column(DIM_PATIENT)
    counts = new_patients.groupBy(key).agg(F.count("*").alias(ROW_WEIGHT))
    warehouse.append(
        _state_table_name(DIM_PATIENT),
        counts,
        BULK_LAYOUT.bucketed_by(key, warehouse.spark),
    )


def _build_versions(name: str, sources: Delivery, rules: Rules) -> DataFrame:
    if name == DIM_PROVIDER:
        return dimensions.build_provider_versions(sources.claims, rules)
    return dimensions.build_payer_versions(sources.remittances, rules)


def _store_versions(warehouse: Namespace, name: str, versions: DataFrame) -> DataFrame:
    state_df = warehouse.replace(_state_table_name(name), versions)
    return warehouse.replace(name, state_df.drop(*_SCD1_TIME_COLUMNS[name]))


def _state_table_name(dimension: str) -> str:
    return f"state_{dimension}"
