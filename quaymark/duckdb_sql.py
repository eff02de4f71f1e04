"""The ``.sql`` files beside the queries, which state the same results in plain DuckDB SQL for checking them."""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def has_sql(name: str) -> bool:
    return name in _files()


def load_sql(name: str) -> str:
    """The statement in ``<name>.sql``, with each ``{{other}}`` replaced by that file's statement as a subquery."""
    return _INCLUDE.sub(
        lambda include: f"(\n{load_sql(include[1])})",
        _files()[name].read_text(encoding="utf-8"),
    )


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}
