"""DuckDB reference SQL for jobs whose result plain SQL can state exactly.

Each ``<job>.sql`` file computes what the job of the same name returns, over the tables
registered as views under their own names. The test suite runs both and compares.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """``job name -> SQL`` for every reference query shipped in this folder."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
