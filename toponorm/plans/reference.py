"""Reference SQL of the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file states, for DuckDB over the input tables registered as views
under their names, what the job of the same name returns. The test suite compares every
job with its file.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql() -> dict[str, str]:
    """Job name -> reference SQL text."""
    out = {}
    for name in sorted(os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(SQL_DIR, name), encoding="utf-8") as handle:
                out[name[:-4]] = handle.read()
    return out
