"""Test streaming jobs with late-arriving data, corrections, crashes and replayed batches."""

import os
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from claimhouse import Namespace
from claimhouse.quality.control_totals import line_totals_by_claim
from claimhouse.streaming import queries
from claimhouse.streaming.landing import STREAM_JOBS, build_landing_job
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    write_source_file,
    rows_of,
    stopping_after_writing,
    write_sources,
)

pytestmark = pytest.mark.usefixtures("three_partitions")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that lands rows, drains a fresh job instance and reads its output table."""
    landing_dir = write_sources(tmp_path / "landing")

    def run_job(job_name, **tables):
        for table, rows in tables.items():
            write_source_file(
                landing_dir, table, f"file-{len(list(tmp_path.rglob('file-*')))}", rows
            )
        job = build_landing_job(
            job_name, landing_dir, Namespace(spark, tmp_path / "target")
        )
        job.drain()
        return job.target.read(job.table)

    return run_job


def get_definition_name(job_name):
    return "line_totals_by_claim" if job_name == "stage_charge_lines" else job_name


def read_final_table(job):
    df = job.target.read(job.table)
    return line_totals_by_claim(df) if job.table.endswith("_staging") else df


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_replaying_written_but_uncommitted_batch_is_idempotent(
    spark, awkward_dir, tmp_path, name
):
    build_landing_job(
        name, awkward_dir, Namespace(spark, tmp_path), files_per_batch=2
    ).run_one_batch()
    (commits_dir,) = tmp_path.glob("_streams/*/commits")
    assert [file.name for file in commits_dir.glob("[0-9]*")] == ["0"]
    # Simulate a crash between the sink write and Spark's checkpoint commit.
    for file in commits_dir.iterdir():
        file.unlink()

    job = build_landing_job(
        name, awkward_dir, Namespace(spark, tmp_path), files_per_batch=2
    )
    job.drain()
    assert_matches_definition(
        read_final_table(job), awkward_dir, get_definition_name(name)
    )


@pytest.mark.parametrize(
    "name", ["claim_remittance", "dim_patient", "claim_payment_match"]
)
def test_retrying_partially_written_batch_is_idempotent(
    spark, awkward_dir, tmp_path, name
):
    def build_job():
        return build_landing_job(
            name, awkward_dir, Namespace(spark, tmp_path), files_per_batch=2
        )

    build_job().run_one_batch()
    with stopping_after_writing(name):
        build_job().drain()
    resumed_job = build_job()
    resumed_job.drain()
    assert_matches_definition(read_final_table(resumed_job), awkward_dir, name)


def test_late_arriving_remittance_updates_totals_but_not_payer(deliver):
    deliver("claim_remittance", eobdetail=[(1, "NEW", None, 10, 1, "2023-01-01")])
    totals_df = deliver(
        "claim_remittance", eobdetail=[(1, "OLD", None, 5, None, "2001-01-01")]
    )
    assert rows_of(totals_df) == [(1, "NEW", 15, 1)]


def test_only_newer_correction_changes_claim_region(deliver):
    def make_header(provider_id, import_date, charges):
        return dict(
            claimid=1,
            providerid=provider_id,
            importdate=import_date,
            totalcharges=charges,
        )

    facilities = [
        {"providerid": 1, "region": "West"},
        {"providerid": 2, "region": "East"},
    ]
    steps = [
        ({"claimdetail": [make_header(1, "2022-01-01", 100)]}, ("West", 1, 100)),
        ({"claimdetail": [make_header(2, "2022-03-01", 70)]}, ("East", 1, 70)),
        ({"claimdetail": [make_header(1, "2022-02-01", 999)]}, ("East", 1, 70)),
    ]
    for tables, expected in steps:
        totals_df = deliver("charges_by_region", facilitydetail=facilities, **tables)
        assert rows_of(totals_df) == [expected]


def test_early_remittances_are_buffered_and_matched_within_inclusive_window(deliver):
    days = ["2021-12-31", "2022-01-01", "2022-04-01 23:59", "2022-04-02"]
    remittances = [(1, "X", None, 10**n, 0, day) for n, day in enumerate(days)]
    assert rows_of(deliver("claim_payment_match", eobdetail=remittances)) == []
    claims = [
        {"claimid": claim_id, "billeddate": "2022-01-01 18:00"}
        for claim_id in (1, 1, 2)
    ]
    assert_same_rows(
        deliver("claim_payment_match", claimdetail=claims),
        [(1, date(2022, 1, 1), 2, 110, 0), (2, date(2022, 1, 1), 0, 0, None)],
    )


def test_running_job_ingests_files_regardless_of_age(spark, tmp_path, namespace):
    landing_dir = write_sources(tmp_path / "landing", claimchargedetail=[(1, "1", 5)])
    write_source_file(tmp_path / "archive", "claimchargedetail", "old", [(1, "1", 5)])
    (old_file,) = (tmp_path / "archive").rglob("old.parquet")
    os.utime(old_file, (1e9, 1e9))

    job = build_landing_job("stage_charge_lines", landing_dir, namespace)
    query = job.start("100 milliseconds")
    try:
        query.processAllAvailable()
        os.link(
            old_file, Path(landing_dir) / "claimchargedetail.parquet" / old_file.name
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(namespace.read(job.table)) == [(1, "1", 5)] * 2


def test_snapshots_remain_readable_after_later_batches(spark, tmp_path, namespace):
    landing_dir = write_sources(
        tmp_path / "landing", facilitydetail=[{"providerid": 1, "region": "A"}]
    )
    job = build_landing_job("charges_by_region", landing_dir, namespace)
    query = job.start("100 milliseconds")
    snapshots = []
    try:
        for claim_id in range(4):
            header = {"claimid": claim_id, "providerid": 1, "totalcharges": 10}
            write_source_file(tmp_path / "drafts", "claimdetail", claim_id, [header])
            relative_path = Path("claimdetail.parquet", f"{claim_id}.parquet")
            os.link(tmp_path / "drafts" / relative_path, landing_dir / relative_path)
            query.processAllAvailable()
            snapshots.append(namespace.read(job.table))
    finally:
        query.stop()
    assert list(map(rows_of, snapshots)) == [[("A", n, 10 * n)] for n in (1, 2, 3, 4)]


def test_patient_is_appended_once_when_batch_timestamps_are_equal(deliver, monkeypatch):
    monkeypatch.setattr("claimhouse.streaming.warehouse._batch_time", lambda: F.lit(1))
    deliver("dim_patient", claimdetail=[{"patient_key": "A"}, {}])
    patients_df = deliver(
        "dim_patient", claimdetail=[{"patient_key": "A"}, {"patient_key": "B"}, {}]
    )
    assert_same_rows(patients_df.select("dim_patient_id"), [("A",), ("B",), (None,)])


def test_stream_rejects_target_table_it_did_not_write(spark, example_dir, namespace):
    namespace.replace("dim_patient", spark.range(1))
    with pytest.raises(ValueError, match="not written by this stream"):
        build_landing_job("dim_patient", example_dir, namespace)


def test_backfill_runs_in_multiple_batches_and_is_idempotent(
    spark, small_dir, tmp_path
):
    original_conf = spark.conf.getAll
    for _ in range(2):
        counts_df = queries.stream_import_quality(spark, small_dir, str(tmp_path))
        assert_matches_definition(counts_df, small_dir, "import_quality")
        assert len(list(tmp_path.glob("_streams/*/commits/[0-9]*"))) == 3
    assert spark.conf.getAll == original_conf
    assert spark.streams.active == []
