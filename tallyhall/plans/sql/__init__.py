"""SQL statements (DuckDB dialect) that state what each query returns.

They read the input tables as views named after the tables and are used to test the
Spark jobs against an independent formulation of the same result.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
