"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("metric_samples", "range_replies", "metric_history", "cpu_forecasts", "energy_readings", "energy_lines")


def duck_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, str(x)) if not isinstance(x, float) else (2, "%.6e" % x) for x in row)


def close(a, b, rel=1e-9, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    return a == b


def compare(spark_df, tables_dir: str, sql: str, rel=1e-9, abs_=1e-9, round_places=None):
    """Assert equal bags of rows, floats within tolerance; returns row count."""
    cols, expected = duck_rows(tables_dir, sql)
    got_cols = spark_df.columns
    assert got_cols == cols, f"columns {got_cols} != {cols}"
    got = [tuple(norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    float_cols = [i for i in range(len(cols)) if any(isinstance(r[i], float) for r in exp + got)]
    def sort_key(r):
        return tuple((x if i not in float_cols else None) for i, x in enumerate(r))
    got.sort(key=lambda r: _key(sort_key(r)) + _key(r))
    exp.sort(key=lambda r: _key(sort_key(r)) + _key(r))
    bad = []
    for g, e in zip(got, exp):
        if not all(close(x, y, rel, abs_) for x, y in zip(g, e)):
            bad.append((g, e))
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
    return len(got)
