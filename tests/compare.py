"""Row-set comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if hasattr(v, "asDict"):
        return {k: _norm(x) for k, x in v.asDict(recursive=False).items()}
    if isinstance(v, dict):
        return {k: _norm(x) for k, x in v.items()}
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return v


def _key(v):
    if isinstance(v, float):
        return ("f", round(v, 6))
    if isinstance(v, dict):
        return ("d", tuple((k, _key(x)) for k, x in sorted(v.items())))
    if isinstance(v, list):
        return ("l", tuple(_key(x) for x in v))
    return ("v", repr(v))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-9)
    if isinstance(a, dict) and isinstance(b, dict):
        return a.keys() == b.keys() and all(_close(a[k], b[k]) for k in a)
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows: list, duck_rows: list, columns: list[str]) -> None:
    left = sorted(([_norm(r[c]) for c in columns] for r in spark_rows), key=_key)
    right = sorted(([_norm(x) for x in r] for r in duck_rows), key=_key)
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    for a, b in zip(left, right):
        assert _close(a, b), f"row differs:\n spark {a}\n duck  {b}"
