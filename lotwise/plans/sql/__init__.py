"""Reference SQL for the jobs, written for DuckDB over the stored tables
registered as views under their own names. Each file states what the job of
the same name returns; the tests compare the two."""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    return {
        p.name[: -len(".sql")]: p.read_text()
        for p in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name)
        if p.name.endswith(".sql")
    }
