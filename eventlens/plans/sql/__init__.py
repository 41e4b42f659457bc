"""Reference SQL (DuckDB dialect) that states what several queries return.

Each ``<query>.sql`` file reads the stored tables as views named after them and
computes the query's rows independently of Spark; the test suite compares both.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
