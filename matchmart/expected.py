"""Reference DuckDB SQL that defines the expected results of the queries.

Each query's SQL is in ``sql/<query>.sql`` next to its module and reads views named after the source
tables. Two header comments are supported. ``-- uses:`` lists shared views from this package's own
``sql`` directory. ``-- open:`` lists columns that the SQL omits because their exact values are not
guaranteed, such as surrogate keys and estimates.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_VIEWS_DIR = Path(__file__).parent / "sql"


def has_sql(query: Callable) -> bool:
    return _sql_path(query).exists()


def open_columns(query: Callable) -> list[str]:
    return _parse_header(_sql_path(query).read_text(encoding="utf-8"), "open")


def load_sql(query: Callable, name: str | None = None) -> str:
    """Load the query's SQL, or the sibling file ``name``, prepending its shared views as CTEs."""
    statement = _sql_path(query, name).read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{view} AS (\n{view_sql})"
        for view, view_sql in _resolve_view_dependencies(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)" if ctes else statement


def _resolve_view_dependencies(statement: str) -> dict[str, str]:
    """Recursively resolve the shared views a statement uses, in dependency order."""
    views: dict[str, str] = {}
    for name in _parse_header(statement, "uses"):
        view_sql = (_SHARED_VIEWS_DIR / f"{name}.sql").read_text(encoding="utf-8")
        views |= {**_resolve_view_dependencies(view_sql), name: view_sql}
    return views


def _sql_path(query: Callable, name: str | None = None) -> Path:
    return Path(inspect.getfile(query)).parent / "sql" / f"{name or query.__name__}.sql"


def _parse_header(statement: str, label: str) -> list[str]:
    match = re.search(rf"^-- {label}: (.+)$", statement, re.MULTILINE)
    return match[1].split(", ") if match else []
