"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLE_NAMES = ("monitoring_sites", "source_products", "chl_tiles", "monthly_uncertainty_tiles", "bloom_measurements",
               "hab_incidents", "risk_requests", "model_replies")


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if f == 0:
            return 0.0
        return f
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, f"{x:.6g}") if isinstance(x, float)
                 else (2, repr(x)) for x in row)


def canon(rows):
    out = [tuple(norm(x) for x in r) for r in rows]
    return sorted(out, key=_key)


def _close(a, b) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) \
            and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLE_NAMES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def diff(spark_df, data_dir: str, sql: str, max_show: int = 5):
    """None when equal, else a short description of the difference."""
    cols, drows = duck_rows(data_dir, sql)
    if list(cols) != list(spark_df.columns):
        return f"columns differ: spark={spark_df.columns} duckdb={cols}"
    a = canon(spark_df.collect())
    b = canon(drows)
    if len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)):
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:max_show]
    only_b = [r for r in b if r not in sa][:max_show]
    return f"rows spark={len(a)} duckdb={len(b)}; only spark: {only_a}; only duckdb: {only_b}"
