"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``sql/<query>.sql`` file reads the credit tables as views named after the
tables and returns the query's rows; the test suite compares the Spark jobs with
them. The run date used for ages is 2026-07-01, the jobs' default.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("lendscope.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def all_reference_sql() -> dict[str, str]:
    folder = resources.files("lendscope.plans").joinpath("sql")
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
