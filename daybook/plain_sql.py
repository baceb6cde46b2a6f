"""Reference implementations of the snapshot queries in plain DuckDB SQL.

Each SQL file is named after its query and stored in the `sql` directory next to the query's module.
It reads the snapshot's tables as views and includes fragments from `daybook/sql` with `{{name}}`.
The tests compare every query against its reference SQL.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_FRAGMENTS_DIR = Path(__file__).parent / "sql"


def plain_sql(query: Callable) -> str | None:
    """Return the reference SQL for a snapshot query, or None if its result is an estimate or model output."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _expand_includes(path) if path.exists() else None


def _expand_includes(path: Path) -> str:
    sql = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: _expand_includes(_FRAGMENTS_DIR / f"{match[1]}.sql"),
        sql,
    )
