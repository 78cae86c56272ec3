"""Reference SQL of the jobs whose result a plain query can state.

Each ``sql/<job>.sql`` file is a brute-force statement of what the job of the
same name returns, written for DuckDB over the input tables registered as views
under their table names.  The test suite runs both and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    folder = resources.files("reelrank.plans") / "sql"
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return (resources.files("reelrank.plans") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
