"""Reference SQL for DuckDB: an independent statement of what each job returns.

Each query runs over the data folder's tables registered as views under their own names. The
statements restate the rules in plain SQL (no shared code with the Spark jobs) and serve as
tests: ``tests/`` runs both and compares the rows.
"""

from __future__ import annotations

from tonefield.plans.sql.statements import REFERENCE_SQL


def reference_sql() -> dict[str, str]:
    return dict(REFERENCE_SQL)
