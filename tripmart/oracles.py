"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each statement lives in a ``.sql`` file beside the job's code and may name
other statements as relations; :func:`oracle_query` inlines those as CTEs.
The input tables are expected as views named after them
(``trips_raw_legacy``, ``trips_raw_current``, ...).
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

SQL_DIRS = (Path(__file__).parent / "plans",
            Path(__file__).parent / "sources",
            Path(__file__).parent / "operators")


@lru_cache(maxsize=1)
def _statements() -> dict[str, str]:
    out = {}
    for d in SQL_DIRS:
        for f in sorted(d.glob("*.sql")):
            out[f.stem] = f.read_text()
    return out


def _dependencies(name: str, stmts: dict[str, str]) -> list[str]:
    text = re.sub(r"--[^\n]*", "", stmts[name])
    return [other for other in stmts
            if other != name and re.search(rf"\b{re.escape(other)}\b", text)]


def oracle_query(name: str) -> str:
    """Self-contained DuckDB SQL for ``name``."""
    stmts = _statements()
    order: list[str] = []

    def visit(n: str, stack: tuple[str, ...] = ()) -> None:
        if n in order or n in stack:
            return
        for dep in _dependencies(n, stmts):
            visit(dep, stack + (n,))
        order.append(n)

    visit(name)
    ctes = [n for n in order if n != name]
    body = stmts[name].strip().rstrip(";")
    if not ctes:
        return body
    with_clause = ",\n".join(f"{n} AS (\n{stmts[n].strip().rstrip(';')}\n)" for n in ctes)
    return f"WITH {with_clause}\nSELECT * FROM (\n{body}\n)"


def oracle_queries() -> dict[str, str]:
    """Every job that has reference SQL, keyed by job name."""
    return {name: oracle_query(name) for name in _statements()}
