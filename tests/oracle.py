"""Compare a Spark result with an independent DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os

import duckdb
import pandas as pd


def duck_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        if not (isinstance(a, datetime.datetime) and isinstance(b, datetime.datetime)):
            return str(a)[:10] == str(b)[:10]
        return str(a)[:19] == str(b)[:19]
    return a == b


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in pdf[cols].itertuples(index=False, name=None)]


def assert_same(spark_df, expected: pd.DataFrame, key: list[str]) -> None:
    cols = spark_df.columns
    got = spark_df.toPandas()
    missing = [c for c in cols if c not in expected.columns]
    assert not missing, f"oracle lacks columns {missing}"

    def sort_key(r):
        return tuple((x is None, str(x)) for x in r[: len(key)])

    order = key + [c for c in cols if c not in key]
    g = sorted(rows_of(got, order), key=sort_key)
    e = sorted(rows_of(expected, order), key=sort_key)
    assert len(g) == len(e), f"row count {len(g)} != oracle {len(e)}"
    for i, (a, b) in enumerate(zip(g, e)):
        for c, x, y in zip(order, a, b):
            assert _close(x, y), f"row {i} key {a[:len(key)]} column {c}: {x!r} != {y!r}"
