"""Reference SQL for reports, one ``.sql`` file per report in ``plans/sql``.

Each file states in plain SQL (DuckDB dialect, tables as views named after the
delivered tables) what the report of the same name returns.  The tests run both
and compare; the SQL is a specification, never what the jobs execute.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("tillroll.plans") / "sql"
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
