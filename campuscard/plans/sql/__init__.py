"""Reference SQL for the jobs, one ``<job>.sql`` file each.

Each file states in plain SQL (DuckDB dialect, tables as views under their own
names) what the job of the same name returns.  The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
