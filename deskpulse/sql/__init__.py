"""Reference SQL (DuckDB dialect) stating what the exact queries return.

Every statement reads the tables as views named after them.  The tests run
each one next to its Spark plan and compare the results row by row.  Shared
pieces (landing-line validation, the exact half-up mean) are fragments
composed into complete statements.
"""

from __future__ import annotations

from deskpulse.sql.fragments import QUERIES


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every query that has a reference."""
    return dict(QUERIES)
