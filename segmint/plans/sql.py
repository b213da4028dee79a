"""Reference SQL (DuckDB dialect) stating what some entry points return.

Each ``<name>.sql`` beside this module describes the result of the entry
point of the same name over the tables registered as views. A line
``-- include: <other>`` is replaced by the body of ``<other>.sql``, so the
feed scoring is written once; files whose name starts with ``_`` are only
included, never run on their own.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The reference SQL of one entry point, with includes expanded."""
    lines = []
    for line in (_HERE / f"{name}.sql").read_text(encoding="utf-8").splitlines():
        if line.startswith("-- include: "):
            lines.append(reference_sql(line.removeprefix("-- include: ").strip()))
        else:
            lines.append(line)
    return "\n".join(lines)


def available() -> list[str]:
    """Names of the entry points that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
