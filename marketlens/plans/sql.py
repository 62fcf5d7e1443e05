"""Access to the DuckDB SQL kept beside the plans."""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL stating what the query ``name`` returns, from ``<name>.sql``."""
    return resources.files("marketlens.plans").joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of all queries that have SQL."""
    folder = resources.files("marketlens.plans")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql"))
