"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("daily_sales", "shop_directory", "item_catalog", "item_categories")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return "NaN"
        return round(float(v), 6) + 0.0
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if isinstance(v, np.integer):
        return int(v)
    return v


def rows_of(records) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def spark_rows(df):
    return rows_of([tuple(r) for r in df.collect()])


def sql_rows(tables_dir: str, sql: str):
    con = duck(tables_dir)
    return rows_of(con.execute(sql).fetchall())


def assert_same(df, tables_dir: str, sql: str, columns=None):
    got = spark_rows(df if columns is None else df.select(*columns))
    want = sql_rows(tables_dir, sql)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for i, (a, b) in enumerate(zip(got, want)):
        if a != b:
            raise AssertionError(f"first difference at sorted row {i}: spark={a} sql={b}")
