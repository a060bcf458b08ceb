"""Row-set comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "grid_zones", "assumption_sheets", "fuel_sheet", "demand_outlook", "line_register",
    "wheeling_tariffs", "renewable_shapes", "plant_register", "register_edits", "load_readings",
    "zone_prices", "group_output", "newbuild_sheet", "hydro_sheets", "market_rules", "load_archive",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
        return _norm(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row, idx):
    return tuple((row[i] is None, str(row[i]) if not isinstance(row[i], float) else f"{row[i]:.6e}") for i in idx)


def _close(a, b, rel=1e-7, abs_=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        except (TypeError, ValueError):
            return False
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def assert_same_rows(spark_df, con, sql: str, key: list[str] | None = None, limit_report: int = 5):
    """The Spark rows equal the SQL rows as multisets (floats within tolerance)."""
    cols = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    res = con.execute(sql)
    sql_cols = [d[0] for d in res.description]
    assert sql_cols == cols, f"columns differ: {cols} vs {sql_cols}"
    want = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs sql {len(want)}"
    idx = [cols.index(k) for k in key] if key else list(range(len(cols)))
    rest = [i for i in range(len(cols)) if i not in idx]
    got.sort(key=lambda r: _sort_key(r, idx + rest))
    want.sort(key=lambda r: _sort_key(r, idx + rest))
    bad = []
    for g, w in zip(got, want):
        if not all(_close(a, b) for a, b in zip(g, w)):
            bad.append((g, w))
    assert not bad, f"{len(bad)} rows differ, e.g. " + "; ".join(f"spark={g} sql={w}" for g, w in bad[:limit_report])
