"""Reference SQL (DuckDB dialect) stating what some queries return, used by the tests.

Each file is one complete statement over the raw tables, registered as views
under their own names, and is named after the query whose result it states.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
