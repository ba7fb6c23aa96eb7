from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import CLASHING_COLUMNS, EDGE_CASE_ROWS, documents


@pytest.fixture(autouse=True)
def few_tasks(three_partitions):
    """Reduce shuffle partitions, since every operator under test runs many small stages."""


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Documents with nulls, empty and very long texts, duplicate IDs and rows, and column name collisions."""
    extra_columns = {name: F.lit(name) for name in CLASHING_COLUMNS}
    return documents(spark, EDGE_CASE_ROWS).withColumns(extra_columns)


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])


@pytest.fixture(scope="session")
def sample(small_dir):
    """The smallest sample documents table as a dict of columns, sorted by ``doc_id``."""
    return (
        pq.read_table(Path(small_dir, "documents.parquet"))
        .sort_by("doc_id")
        .to_pydict()
    )
