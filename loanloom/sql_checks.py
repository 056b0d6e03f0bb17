"""Reference SQL statements used to test the queries.

Each query that can be expressed in SQL has a DuckDB `<query>.sql` file next to its code. These
files are deliberately naive and not designed to scale. `{{name}}` inlines another as a subquery.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent


def list_sql_files() -> dict[str, Path]:
    """Return the paths of all SQL statements and shared fragments, keyed by name."""
    return {path.stem: path for path in sorted(_PACKAGE.glob("*/*.sql"))}


def load_statement(name: str) -> str:
    """Load a SQL statement and expand its includes. It expects views named after the tables."""
    sql = list_sql_files()[name].read_text(encoding="utf-8").strip()
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"({load_statement(match[1])})", sql)
