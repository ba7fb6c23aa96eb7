"""SQL views that give stored tables stable names, since their paths change with every load."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from claimhouse.functions.naming import quoted
from claimhouse.runtime.session import run_concurrently
from claimhouse.sources.namespace import Namespace


def register_temporary_views(namespace: Namespace) -> None:
    """Register each table as a session-scoped temporary view with the same name."""
    for name in namespace.tables():
        namespace.read(name).createOrReplaceTempView(name)


def register_catalog_views(
    namespace: Namespace, database: str, tables: Iterable[str] | None = None
) -> None:
    """Compact pending upserts and create a ``<database>.<table>`` view of each table's snapshot.

    The views own no files, so dropping them or their database does not delete any data.
    """
    spark = namespace.spark
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [database])

    def register_view(name: str) -> None:
        view_name = ".".join(map(quoted, [*database.split("."), name]))
        spark.sql(
            f"CREATE OR REPLACE VIEW {view_name} AS {_build_view_sql(namespace, name)}"
        )

    table_names = dict.fromkeys(tables or namespace.tables())
    run_concurrently(spark, [partial(register_view, name) for name in table_names])


def _build_view_sql(namespace: Namespace, name: str) -> str:
    df = namespace.compact(name)
    if not df.inputFiles():
        null_exprs = (
            f"CAST(NULL AS {dtype}) AS {quoted(column)}" for column, dtype in df.dtypes
        )
        return f"SELECT {', '.join(null_exprs)} WHERE false"
    columns = ", ".join(map(quoted, df.columns))
    scans = (
        f"SELECT {columns} FROM parquet.{quoted(path)}"
        for path in namespace.folders(name)
    )
    return " UNION ALL ".join(scans)
