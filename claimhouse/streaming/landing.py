"""Registry of streaming jobs that read source files from a landing directory."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimhouse.sources.delivery import Delivery, table_location
from claimhouse.sources.namespace import Namespace
from claimhouse.sources.schemas import CHARGE_LINES, CLAIMS, FACILITIES, REMITTANCES
from claimhouse.streaming import matching, monitors, regions, warehouse
from claimhouse.streaming.arrivals import read_landing_stream
from claimhouse.streaming.sinks import StreamJob

# Job name -> (builder, source tables in argument order). Facilities are read as a static table.
STREAM_JOBS = {
    "stage_charge_lines": (warehouse.stage_charge_lines, [CHARGE_LINES]),
    "claim_remittance": (warehouse.claim_remittance, [REMITTANCES]),
    "dim_provider": (warehouse.dim_provider, [CLAIMS]),
    "dim_patient": (warehouse.dim_patient, [CLAIMS]),
    "daily_payments": (monitors.daily_payments, [REMITTANCES]),
    "import_quality": (monitors.import_quality, [CLAIMS]),
    "claim_payment_match": (matching.claim_payment_match, [CLAIMS, REMITTANCES]),
    "charges_by_region": (regions.charges_by_region, [CLAIMS, FACILITIES]),
}


def build_landing_job(
    name: str, landing_dir: str, target: Namespace, files_per_batch: int | None = None
) -> StreamJob:
    """Build the named job, reading the files that land in ``<landing_dir>/<table>.parquet/``."""

    def read_source(table: str) -> DataFrame:
        if table == FACILITIES:
            return Delivery.from_folder(target.spark, landing_dir).facilities
        path = table_location(landing_dir, table)
        return read_landing_stream(target.spark, path, table, files_per_batch)

    build_job, tables = STREAM_JOBS[name]
    return build_job(*map(read_source, tables), target)
