"""Reference implementations of the queries in plain DuckDB SQL, used to validate their results independently.

Each statement is a file in the ``sql`` directory next to its query. It reads the input tables by name, and a
``{{ name }}`` placeholder references the result of another statement.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statement_files() -> dict[str, Path]:
    """Return the SQL file paths, keyed by statement name."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.rglob("sql/*.sql"))
    }


def render_statement(name: str) -> str:
    """Render a self-contained statement, recursively inlining its dependencies as subqueries."""
    template = statement_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{ (\w+) \}\}", lambda match: f"(\n{render_statement(match[1])})", template
    )
