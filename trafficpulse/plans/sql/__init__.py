"""DuckDB reference SQL of the jobs whose result a query can state, one file per job.

Each ``<job>.sql`` file reads the stored tables as views under their own names and
returns the job's result; the test suite compares every job with its file.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return dict(sorted(out.items()))
