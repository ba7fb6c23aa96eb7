"""Publishing dashboard reports from the warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimhouse.model.dimensions import DIM_FACILITY, DIM_PATIENT, DIM_PAYER
from claimhouse.model.fact import FACT_TABLE
from claimhouse.plans.fact_table import read_facts_for_year
from claimhouse.reports import dashboard
from claimhouse.sources.namespace import Namespace

# Maps each published report table to its measure column.
REPORT_MEASURES = {
    "report_charges_by_region": "total_charges",
    "report_claims_by_admission_type": "num_claims",
    "report_units_by_quarter": "total_units",
    "report_top_payers_by_claims": "num_claims",
    "report_top_payers_by_paid": "total_paid",
    "report_paid_vs_charges": "total_paid_amount",
}


def publish_dashboard(
    warehouse: Namespace,
    results: Namespace,
    year: int = dashboard.DEFAULT_YEAR,
    payers_by_claims: int = dashboard.TOP_PAYERS_BY_CLAIMS,
    payers_by_paid: int = dashboard.TOP_PAYERS_BY_PAID,
) -> dict[str, DataFrame]:
    """Write the six reports to ``results``, atomically replacing the previous versions."""
    facts, facilities, patients, payers = map(
        warehouse.read, (FACT_TABLE, DIM_FACILITY, DIM_PATIENT, DIM_PAYER)
    )
    reports = (
        dashboard.charges_by_region(facts, facilities),
        dashboard.claims_by_admission_type(facts, patients),
        dashboard.units_by_quarter(read_facts_for_year(warehouse, year), year),
        dashboard.top_payers_by_claims(facts, payers, payers_by_claims),
        dashboard.top_payers_by_paid(facts, payers, payers_by_paid),
        dashboard.paid_vs_charges(facts),
    )
    with results.transaction():
        return results.replace_all(dict(zip(REPORT_MEASURES, reports, strict=True)))
