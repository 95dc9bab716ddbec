"""Row comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import math

import duckdb
import numpy as np

TABLES = [
    "post_feed", "review_files", "scan_files", "fetched_pages", "score_requests", "stop_words",
    "ensemble_members", "track_rules", "documents", "labels",
]


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, np.integer)):
        return (2, float(v))
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return (3, "nan")
        return (2, round(float(v), 6))
    if isinstance(v, (list, tuple, np.ndarray)):
        return (4, tuple(_norm(x) for x in v))
    if hasattr(v, "replace") and hasattr(v, "tzinfo"):
        return (5, v.replace(tzinfo=None).isoformat())
    return (6, str(v))


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == 2:
        return abs(a[1] - b[1]) <= 1e-6 * max(1.0, abs(a[1]), abs(b[1]))
    if a[0] == 4:
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a[1] == b[1]


def compare(spark_df, data_dir: str, sql: str) -> list[str]:
    """Problems found (empty when the results agree as multisets of rows)."""
    cols, ref = duckdb_rows(data_dir, sql)
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: spark {spark_df.columns} vs sql {cols}")
        if sorted(spark_df.columns) != sorted(cols):
            return problems
    got = [tuple(r[c] for c in cols) for r in spark_df.collect()]
    if len(got) != len(ref):
        problems.append(f"row counts differ: spark {len(got)} vs sql {len(ref)}")
    a = sorted((tuple(_norm(v) for v in r) for r in got), key=repr)
    b = sorted((tuple(_norm(v) for v in r) for r in ref), key=repr)
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(p, q) for p, q in zip(x, y))]
    if bad:
        problems.append(f"{len(bad)} rows differ, first: spark {bad[0][0]} vs sql {bad[0][1]}")
    return problems
