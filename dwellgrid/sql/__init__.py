"""DuckDB SQL stating what some jobs return, over the same Parquet tables.

Each ``<job name>.sql`` file computes the result of the job of that name in
``dwellgrid.jobs`` from views named after the tables (``positions``,
``position_lines``, ``run_requests``). The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    return {name: load(name) for name in sql_names()}
