"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "transactions",
    "user_homes",
    "txn_csv_lines",
    "scoring_requests",
    "model_scores",
    "model_registry",
    "model_slots",
    "model_nodes",
)


def duck_frame(sql: str, root: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _is_null(v) -> bool:
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _same(a, b, tol: float) -> bool:
    if _is_null(a) and _is_null(b):
        return True
    if _is_null(a) or _is_null(b):
        return False
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(b))
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b or str(a) == str(b)


def mismatches(spark_df, sql: str, root: str, key, tol: float = 1e-6) -> list[str]:
    """Rows or cells that differ between the Spark result and the SQL, as messages."""
    key = [key] if isinstance(key, str) else list(key)
    a = spark_df.toPandas()
    b = duck_frame(sql, root)
    problems = []
    if list(a.columns) != list(b.columns):
        return [f"columns {list(a.columns)} != {list(b.columns)}"]
    if len(a) != len(b):
        return [f"rows {len(a)} != {len(b)}"]
    a = a.sort_values(key, na_position="first").reset_index(drop=True)
    b = b.sort_values(key, na_position="first").reset_index(drop=True)
    for c in a.columns:
        for i in range(len(a)):
            if not _same(a[c].iloc[i], b[c].iloc[i], tol):
                problems.append(f"{c} at {a.loc[i, key].tolist()}: {a[c].iloc[i]!r} != {b[c].iloc[i]!r}")
                if len(problems) > 10:
                    return problems
    return problems
