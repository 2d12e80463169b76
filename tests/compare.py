"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ["tx_messages", "tx_ledger", "client_profiles", "verdicts", "verdict_feed", "prediction_log",
          "api_requests", "consumer_offsets", "metric_points", "online_ledger"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    """One value as a comparable Python value; null stays None and NaN becomes "NaN"."""
    if v is None:
        return None
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, list):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_value(x)) for k, x in v.items()))
    return v


def _rows(table, columns: list[str]) -> list[tuple]:
    """Rows of an Arrow table, which keeps null apart from NaN in every type."""
    data = table.select(columns).to_pylist()
    return [tuple(_norm_value(r[c]) for c in columns) for r in data]


def _same(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return a == b


def _key(row):
    return tuple((x is None, str(x) if not isinstance(x, float) else f"{x:.6g}") for x in row)


def assert_same_rows(spark_df, sql: str, root: str, rel: float = 1e-9) -> int:
    """Spark rows equal the SQL rows as multisets (floats within ``rel``). Returns the row count."""
    got = spark_df.toArrow()
    want = duck(root).sql(sql).to_arrow_table()
    columns = list(got.column_names)
    assert sorted(columns) == sorted(want.column_names), (columns, list(want.column_names))
    g = sorted(_rows(got, columns), key=_key)
    w = sorted(_rows(want, columns), key=_key)
    assert len(g) == len(w), f"row counts differ: spark {len(g)} vs sql {len(w)}"
    for i, (x, y) in enumerate(zip(g, w)):
        assert all(_same(a, b, rel) for a, b in zip(x, y)), f"row {i} differs:\n spark {x}\n sql   {y}\n columns {columns}"
    return len(g)
