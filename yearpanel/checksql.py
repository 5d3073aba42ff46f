"""DuckDB statements that state independently what some jobs return.

Each job with such a statement has a ``NAME.sql`` file beside its code. A file
may start with ``-- uses: a, b`` to build on shared statements (landed pages,
records, cleaned rows), which are prepended as common table expressions. The
statements run over views named after the panel's tables and are used by the
test suite to check the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).parent
_DIRS = [_ROOT / "operators", _ROOT / "plans", _ROOT / "streaming"]


def _read(name: str) -> tuple[list[str], str]:
    for d in _DIRS:
        p = d / f"{name}.sql"
        if p.exists():
            text = p.read_text()
            deps: list[str] = []
            lines = text.splitlines()
            if lines and lines[0].startswith("-- uses:"):
                deps = [x.strip() for x in lines[0][len("-- uses:"):].split(",") if x.strip()]
                text = "\n".join(lines[1:])
            return deps, text.strip().rstrip(";")
    raise KeyError(name)


def _closure(name: str, seen: list[str]) -> None:
    deps, _ = _read(name)
    for d in deps:
        if d not in seen:
            _closure(d, seen)
            seen.append(d)


def duckdb_sql(name: str) -> str:
    """The full DuckDB statement for ``name`` with its shared parts inlined."""
    order: list[str] = []
    _closure(name, order)
    _, body = _read(name)
    if not order:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_read(d)[1]}\n)" for d in order)
    if body[:4].upper() == "WITH":
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"


def available() -> list[str]:
    shared = {"landed_pages", "landed_records", "clean_rows", "latest_rows", "yoy_rows", "stored_latest_rows"}
    names = sorted(p.stem for d in _DIRS for p in d.glob("*.sql"))
    return [n for n in names if n not in shared]
