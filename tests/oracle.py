"""Compare a Spark result with a DuckDB query over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["log_events", "log_files", "processed_calls", "call_table", "call_exports", "events"]


def data_dir(scale: str) -> str:
    """Folder of one scale under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v else None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def multiset(rows, columns=None):
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    """Equal multisets of rows, columns matched by the SQL result's names."""
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = multiset(res.fetchall())
    got = multiset(spark_df.select(*names).collect())
    if expected == got:
        return True, f"{sum(got.values())} rows equal"
    missing = expected - got
    extra = got - expected
    sample = f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"
    return False, (
        f"expected {sum(expected.values())} rows, got {sum(got.values())}; "
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; {sample}"
    )
