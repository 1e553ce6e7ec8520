"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``sql/<job>.sql`` file is a DuckDB query over views named ``tracks``,
``tracks_previous``, ``interactions`` and ``interactions_test``; the tests compare the Spark job
with it on the same tables.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every job that has a reference query."""
    folder = resources.files("encore.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return out
