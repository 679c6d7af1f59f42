"""Reference results of the batch jobs, written as DuckDB SQL over the raw tables.

Each ``<job>.sql`` file states what the job of the same name returns, as a
plain relational query over views named after the tables (``number_lines``,
``indexed_lines``, ``word_lines``, ``sample_plans``, ``generator_specs``).
They exist to check the Spark jobs against an independent engine.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(
        entry.name[: -len(".sql")]
        for entry in resources.files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )
