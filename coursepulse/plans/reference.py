"""Reference SQL for the analyses, written independently of the Spark plans.

Each ``<name>.sql`` file in this folder states, in plain SQL over the raw
tables (registered as views under their table names), what the analysis of
the same name returns.  The files continue the shared WITH list in
``typed_tables.sql``; shared steps live in fragments named ``_*.sql`` and
are pulled in with a ``-- include: _name`` line.  The test suite runs them on DuckDB and compares the
results with the Spark plans; they are a specification, not an execution
path.

r1(a / b) for integers a >= 0, b > 0 is written ``(20*a + b) // (2*b) / 10.0``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_PREFIX = "typed_tables"


def reference_names() -> list[str]:
    """Names of the analyses that have reference SQL (fragments start with '_')."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != _PREFIX and not p.stem.startswith("_"))


def _expand(text: str) -> str:
    # A line "-- include: _fragment" is replaced by that fragment's steps.
    out = []
    for line in text.splitlines():
        if line.startswith("-- include: "):
            out.append(_expand((_HERE / f"{line.split(': ', 1)[1].strip()}.sql").read_text()))
        else:
            out.append(line)
    return "\n".join(out)


def reference_sql(name: str) -> str:
    """Complete reference SQL text for the analysis ``name``."""
    prefix = (_HERE / f"{_PREFIX}.sql").read_text()
    body = _expand((_HERE / f"{name}.sql").read_text())
    return prefix.rstrip() + "\n" + body
