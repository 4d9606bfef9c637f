"""Reference SQL that specifies the expected query results.

Each package keeps its statements in its ``sql`` directory. They are written for DuckDB, favouring
clarity over performance, and the tests compare the Spark queries against them. A ``{{name}}``
placeholder includes the contents of another file.
"""

import re
from functools import cache
from pathlib import Path

PACKAGE_DIR = Path(__file__).parent


@cache
def sql_files(*roots: Path) -> dict[str, Path]:
    """Return the paths of the SQL files in the library and under ``roots``, keyed by file stem."""
    return {
        path.stem: path
        for root in (PACKAGE_DIR, *roots)
        for path in root.rglob("*.sql")
    }


def load_sql(name: str, *roots: Path) -> str:
    """Load the SQL statement ``name`` and recursively expand its placeholders."""
    return render_sql(
        sql_files(*roots)[name].read_text(encoding="utf-8").strip(), *roots
    )


def render_sql(statement: str, *roots: Path) -> str:
    """Replace each ``{{name}}`` placeholder with the contents of that SQL file."""
    return re.sub(r"\{\{(\w+)\}\}", lambda match: load_sql(match[1], *roots), statement)
