"""Compare a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal
from pathlib import Path

import duckdb

INPUT_TABLES = (
    "account_holders",
    "accounts",
    "movements",
    "landing_lines",
    "opening_balances",
    "holder_updates",
    "directory_users",
    "group_members",
    "grant_log",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def _signature(row) -> tuple:
    # Exact fields only; floats are matched with a tolerance afterwards.
    return tuple("<float>" if isinstance(v, float) else v for v in row)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    return a == b


def compare(spark_df, data_dir: str, sql: str, rel: float = 1e-9) -> None:
    """Rows must match as a multiset: exact fields equal, floats within ``rel``."""
    cols, expected = duckdb_rows(data_dir, sql)
    got_cols = spark_df.columns
    assert got_cols == cols, f"columns differ: {got_cols} != {cols}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    want = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    pool: dict[tuple, list[tuple]] = {}
    for r in got:
        pool.setdefault(_signature(r), []).append(r)
    missing = []
    for r in want:
        candidates = pool.get(_signature(r), [])
        for i, c in enumerate(candidates):
            if all(_close(a, b, rel) for a, b in zip(r, c)):
                candidates.pop(i)
                break
        else:
            missing.append(r)
    assert not missing, f"{len(missing)} expected rows not produced, e.g. {missing[:3]}"
