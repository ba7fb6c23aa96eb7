import json
import re
from pathlib import Path

import pytest

from claimhouse import Namespace
from claimhouse.catalog import get_all_queries
from claimhouse.cli import main
from tests.support import assert_matches_definition


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        capsys.readouterr()
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


def test_stream_writes_expected_table(spark, run, awkward_dir, tmp_path):
    run("stream", "dim_provider", awkward_dir, tmp_path)
    stored_df = Namespace(spark, tmp_path).read("dim_provider")
    assert_matches_definition(stored_df, awkward_dir, "dim_provider")


def test_run_prints_preview_and_writes_full_result(spark, run, awkward_dir, tmp_path):
    assert "top 2 rows" in run(
        "run", "claim_units", awkward_dir, "--into", tmp_path, "--rows", 2
    )
    stored_df = Namespace(spark, tmp_path).read("claim_units")
    assert_matches_definition(stored_df, awkward_dir, "claim_units")


def test_run_accepts_query_parameters_and_rejects_unknown_ones(run, example_dir):
    assert " 14|" in run(
        "run", "report_units_by_quarter", example_dir, "--set", "year=2021"
    )
    with pytest.raises(SystemExit, match="no parameter month"):
        run("run", "report_units_by_quarter", example_dir, "--set", "month=1")


def test_every_query_is_listed_and_documented(run):
    assert set(get_all_queries()) <= set(run("list").split())
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert re.findall(r"^\| `(\w+)`", query_docs, re.MULTILINE) == list(
        get_all_queries()
    )
