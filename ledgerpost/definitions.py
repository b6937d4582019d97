"""DuckDB reference queries that define each job's expected output under the default settings.

The queries live in the ``sql`` directory next to the jobs. They favor readability over scalability,
and the tests compare job output against them. No job runs them.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def is_defined(name: str) -> bool:
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Load the SQL for a job or shared step. It queries views named after the input tables."""
    return expand_sql_references(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_sql_references(sql: str) -> str:
    """Replace each ``{{name}}`` with the definition of ``name`` as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_definition(match[1])})", sql
    )
