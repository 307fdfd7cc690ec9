"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<name>.sql`` file computes the result of the query of the same name over
the raw tables registered as views under their own names. The test suite runs
them with DuckDB and compares against the Spark plans.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
