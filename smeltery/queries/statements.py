"""Reference implementations of the named queries in plain DuckDB SQL.

A query's statement is ``sql/<name>.sql`` next to its module and reads the input tables by name. The
tests compare the Spark results against these. A ``-- uses: a, b`` line declares dependencies on other
statements in this package, which are inlined as CTEs.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_FOLDER = Path(__file__).parent / "sql"
_USES = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement_of(query: Callable[..., object]) -> str | None:
    """Return the self-contained SQL for a query function, or ``None`` if it has no SQL equivalent."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _self_contained(sql_path) if sql_path.exists() else None


def statement(name: str) -> str:
    """Return the self-contained SQL for a named statement in this package."""
    return _self_contained(_FOLDER / f"{name}.sql")


def _self_contained(sql_path: Path) -> str:
    dependencies: dict[str, str] = {}

    def load_sql(path: Path) -> str:
        sql = path.read_text(encoding="utf-8")
        for line in _USES.findall(sql):
            for name in line.split(", "):
                if name not in dependencies:
                    dependencies[name] = load_sql(_FOLDER / f"{name}.sql")
        return sql

    body = load_sql(sql_path)
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{body})" if dependencies else body
