"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["pos_daily", "store_master", "item_master", "visit_responses", "response_mapping", "pay_cycle",
          "holiday_calendar", "alert_caps", "sku_prices", "usage_records", "documents", "embeddings", "labels"]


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
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, _dt.date):
        return _dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist"):
        return [_norm(x) for x in v.tolist()]
    if isinstance(v, (list, tuple)):
        return [_norm(x) for x in v]
    return v


def _close(a, b, rel: float, abs_tol: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(_close(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, _dt.datetime) or isinstance(b, _dt.datetime):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def assert_same(spark_df, con, sql: str, keys: list[str], rel: float = 1e-6, abs_tol: float = 1e-6,
                money_tol: float = 0.011, cols: list[str] | None = None, max_report: int = 5) -> int:
    """Rows must match one-to-one by ``keys``; numbers within tolerance
    (columns of decimal type get ``money_tol``: rounding of a float at a cent
    boundary may legitimately differ by one cent between engines)."""
    cols = cols or spark_df.columns
    money = {f.name for f in spark_df.schema.fields if f.dataType.typeName() == "decimal"}
    got = spark_df.select(*cols).toPandas()
    exp = con.execute(sql).df()[cols]
    assert len(got) == len(exp), f"row count {len(got)} != reference {len(exp)}"
    g = {tuple(_norm(r[k]) for k in keys): r for r in got.to_dict("records")}
    e = {tuple(_norm(r[k]) for k in keys): r for r in exp.to_dict("records")}
    assert len(g) == len(got), "keys are not unique in the result"
    missing = [k for k in e if k not in g]
    assert not missing, f"keys missing from result, e.g. {missing[:max_report]}"
    bad = []
    for k, er in e.items():
        gr = g[k]
        for c in cols:
            tol = money_tol if c in money else abs_tol
            if not _close(gr[c], er[c], rel, tol):
                bad.append((k, c, gr[c], er[c]))
    assert not bad, f"{len(bad)} mismatches, e.g. {bad[:max_report]}"
    return len(got)
