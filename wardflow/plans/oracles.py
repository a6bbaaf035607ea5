"""Reference SQL for the named queries, one ``<query>.sql`` file each in ``plans/sql``.

Each file is plain SQL over the warehouse tables registered as views under their own
names (it runs on DuckDB); tests compare the Spark query with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text for every query that has reference SQL."""
    folder = resources.files("wardflow.plans") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
