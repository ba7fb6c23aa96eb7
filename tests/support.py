"""Test helpers for building small source tables and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from claimhouse import Namespace
from claimhouse.definitions import load_sql_definition
from claimhouse.operators.skew import HOT_KEY_ROWS_SETTING
from claimhouse.sources.delivery import DELTA_SUFFIX, SECOND_DELTA_SUFFIX
from claimhouse.sources.schemas import SOURCE_COLUMNS

_SUFFIXES = ("", DELTA_SUFFIX, SECOND_DELTA_SUFFIX)
ALL_TABLES = [table + suffix for table in SOURCE_COLUMNS for suffix in _SUFFIXES]

# Force small inputs through the large-table code paths: hot keys, many partitions, shuffle joins.
CLUSTER_LIKE_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "2",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

_TYPES = {
    "bigint": (pa.int64(), int),
    "int": (pa.int32(), int),
    "string": (pa.string(), str),
    "date": (pa.date32(), lambda value: date.fromisoformat(str(value))),
    "timestamp_ntz": (
        pa.timestamp("us"),
        lambda value: datetime.fromisoformat(str(value)),
    ),
    "decimal(18,2)": (pa.decimal128(18, 2), lambda value: Decimal(str(value))),
}


def make_source_table(table, rows):
    """Build an Arrow table with the source schema from full tuples or dicts of non-null columns."""
    columns = SOURCE_COLUMNS[table.partition("_")[0]]
    rows = [
        row if isinstance(row, dict) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    arrays = {}
    for name, spark_type in columns.items():
        arrow_type, convert = _TYPES[spark_type]
        values = [None if row.get(name) is None else convert(row[name]) for row in rows]
        arrays[name] = pa.array(values, arrow_type)
    return pa.table(arrays)


def write_sources(folder, files=1, **tables):
    """Write all source tables, leaving unspecified ones empty, and return the directory path."""
    for table in ALL_TABLES:
        for part in range(files):
            write_source_file(
                folder, table, f"part-{part}", tables.get(table, [])[part::files]
            )
    return str(folder)


def write_source_file(folder, table, file_stem, rows):
    table_path = Path(folder) / f"{table}.parquet"
    table_path.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_source_table(table, rows), table_path / f"{file_stem}.parquet")


def make_source_df(spark, table, rows):
    return spark.createDataFrame(make_source_table(table, rows))


def make_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


@contextmanager
def _connect_to_sources(folder):
    with duckdb.connect() as connection:
        for table in ALL_TABLES:
            table_path = Path(folder) / f"{table}.parquet"
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        yield connection


def query_sources(folder, sql):
    """Run a DuckDB query on the source tables in ``folder`` and return (column names, rows)."""
    with _connect_to_sources(folder) as connection:
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def query_reference_df(folder, definition_name):
    with _connect_to_sources(folder) as connection:
        return connection.execute(load_sql_definition(definition_name)).df()


def query_reference_rows(folder, definition_name):
    return query_sources(folder, load_sql_definition(definition_name))[1]


def assert_matches_definition(result, folder, definition_name):
    columns, expected = query_sources(folder, load_sql_definition(definition_name))
    assert result.columns == columns
    assert_same_rows(result, expected)


def rows_of(result):
    return [tuple(row) for row in result.collect()]


def assert_same_rows(result, expected):
    """Assert that rows match in any order, including duplicates, with a tolerance for doubles."""
    actual = rows_of(result)
    if any(data_type == "double" for _, data_type in result.dtypes):
        assert len(actual) == len(expected)
        for row, reference in zip(
            sorted(actual, key=_nulls_last_key), sorted(expected, key=_nulls_last_key)
        ):
            assert all(map(_values_match, row, reference)), f"{row} is not {reference}"
    else:
        observed = Counter(actual)
        reference = Counter(expected)
        unexpected = observed - reference
        missing = reference - observed
        assert (
            not unexpected and not missing
        ), f"{list(unexpected)[:5]} for {list(missing)[:5]}"


def _nulls_last_key(row):
    return [(value is None, value) for value in row]


def _values_match(value, wanted):
    if isinstance(value, float) and wanted is not None:
        return math.isclose(value, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return value == wanted


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping_after_writing(table):
    """Inject a failure after a partial, unpublished write of ``table``; the block must raise it."""
    original_write = Namespace._write

    def write_and_fail(namespace, name, df, layout):
        if name != table:
            return original_write(namespace, name, df, layout)
        original_write(namespace, name, df.limit(1), layout)
        raise InterruptedError("stopped for the test")

    with patch.object(Namespace, "_write", write_and_fail):
        with pytest.raises(Exception, match="stopped for the test"):
            yield


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _get_child_nodes(plan):
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan":
        return [plan.executedPlan()]
    if name.endswith("QueryStage"):
        return [plan.plan()]
    children = plan.children()
    return [children.apply(i) for i in range(children.size())]


def _find_parquet_scans(plan, is_shuffled=False):
    """Yield each Parquet scan in a physical plan and whether it is shuffled before any join."""
    name = plan.nodeName()
    if name.startswith("Scan parquet"):
        yield plan, is_shuffled
    for child in _get_child_nodes(plan):
        yield from _find_parquet_scans(
            child, name == "Exchange" or is_shuffled and "Join" not in name
        )


@contextmanager
def recording_scans():
    """Record (directory name, is_shuffled) for each Parquet scan feeding a write in the block."""
    scans = []
    original_init = DataFrameWriter.__init__

    def record_and_init(writer, df):
        for scan, is_shuffled in _find_parquet_scans(
            df._jdf.queryExecution().executedPlan()
        ):
            scans.append(
                (scan.relation().location().rootPaths().head().getName(), is_shuffled)
            )
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", record_and_init):
        yield scans


def count_scanned_rows(result):
    """Run the query and return the total number of rows output by its Parquet scans."""
    result.collect()
    scans = _find_parquet_scans(result._jdf.queryExecution().executedPlan())
    return sum(scan.metrics().apply("numOutputRows").value() for scan, _ in scans)


def count_shuffled_rows(result):
    """Run the query and return the total number of shuffle records written."""

    def count_shuffle_records(plan):
        is_shuffle = plan.nodeName() == "Exchange"
        node_records = (
            plan.metrics().apply("shuffleRecordsWritten").value() if is_shuffle else 0
        )
        return node_records + sum(map(count_shuffle_records, _get_child_nodes(plan)))

    result.collect()
    return count_shuffle_records(result._jdf.queryExecution().executedPlan())
