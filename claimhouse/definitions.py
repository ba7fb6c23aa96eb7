"""Reference implementations of the exact queries in DuckDB SQL.

The files in each package's ``sql`` directory define the business rules without optimizing for
performance, and the tests validate the Spark jobs against them. They read source tables by name,
and ``${name}`` references the result of another definition.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_definition_names() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_SQL_FILES)


def load_sql_definition(name: str) -> str:
    """Load the named SQL definition, recursively inlining its dependencies as subqueries."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
