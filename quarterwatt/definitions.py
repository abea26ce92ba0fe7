"""Reference implementations of the jobs in plain DuckDB SQL.

Each `.sql` file sits next to the code it describes and is named after its result. It reads the input
tables by name, assumes the UTC time zone, and may reference another file's result as `{name}`. The
tests compare each job against its SQL definition, if it has one.
"""

import re
from functools import cache
from pathlib import Path

_REFERENCE_PATTERN = re.compile(r"\{([a-z_]+)\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_find_sql_files())


def build_sql_definition(name: str) -> str:
    """Return the named definition as a self-contained SQL statement, with references inlined as subqueries."""
    sql = _find_sql_files()[name].read_text(encoding="utf-8")
    return _REFERENCE_PATTERN.sub(
        lambda match: f"(\n{build_sql_definition(match[1])})", sql
    )
