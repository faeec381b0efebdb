"""DuckDB SQL that states what some jobs return, one ``<job>.sql`` file per job.

Each file reads the tables as views under their table names. Tests run the
SQL and the Spark job on the same small tables and compare the results.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    """Names of the jobs that have SQL."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    """The SQL text for job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
