"""Reference SQL for the jobs, as plain DuckDB-compatible text over the raw tables.

Each ``<name>.sql`` beside the job modules states what one job returns, independently of the
Spark code, and the tests compare the two.  A file may start with
``-- uses: a, b``: those relations are prepended as common table expressions
(recursively, each once, dependencies first), so a mart's SQL reads the
staged relations by name just like the Spark job does.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent


@cache
def _text(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _uses(name: str) -> list[str]:
    deps: list[str] = []
    for line in _text(name).splitlines():
        if line.startswith("-- uses:"):
            deps += [d.strip() for d in line[len("-- uses:"):].split(",") if d.strip()]
    return deps


def _order(name: str, seen: list[str]) -> None:
    for dep in _uses(name):
        if dep not in seen:
            _order(dep, seen)
            seen.append(dep)


def available() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    """Self-contained SQL for one job over views named after the raw tables."""
    deps: list[str] = []
    _order(name, deps)
    body = _text(name).strip()
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_text(d).strip()}\n)" for d in deps)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"
