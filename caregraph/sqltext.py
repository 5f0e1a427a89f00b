"""Reference SQL implementations of the jobs.

Each package keeps its queries in its ``sql`` directory. They are written in the DuckDB dialect against views
named after the source tables. They favour clarity over performance, and the tests compare job output with them.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def sql_files() -> dict[str, Path]:
    """Map each query name to its SQL file."""
    return {path.stem: path for path in sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))}


def expand_includes(query: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named query as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{read_sql(match[1])})", query)


def read_sql(name: str) -> str:
    """Return the named query with its includes expanded."""
    return expand_includes(sql_files()[name].read_text(encoding="utf-8"))
