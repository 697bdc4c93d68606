"""SQL statements that state what some jobs return, for checking them with DuckDB.

Each statement reads the landed tables as views under their own names. They live as
.sql files beside the operator modules, named for what they compute.
"""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.dirname(__file__)), "operators", "sql")


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every .sql file shipped."""
    out = {}
    if os.path.isdir(SQL_DIR):
        for name in sorted(os.listdir(SQL_DIR)):
            if name.endswith(".sql"):
                with open(os.path.join(SQL_DIR, name)) as fh:
                    out[name[:-4]] = fh.read()
    return out
