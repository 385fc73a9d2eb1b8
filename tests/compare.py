"""Comparing a Spark result with expected-result SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
import pandas as pd

TABLES = ["invoice_lines", "feed_files", "trade_parties", "drug_catalog",
          "supplier_payments", "credit_notes", "price_ceilings", "assistant_messages"]


def duckdb_connection(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_columns(base_dir: str, sql: str) -> list[str]:
    cur = duckdb_connection(base_dir).execute(f"SELECT * FROM ({sql}) LIMIT 0")
    return [d[0] for d in cur.description]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if v != v:
            return None
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return v.to_pydatetime().isoformat()
    if isinstance(v, dt.datetime):
        if v.tzinfo:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def rows_of(records) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def spark_rows(df) -> list[tuple]:
    return rows_of(df.collect())


def duck_rows(base_dir: str, sql: str) -> list[tuple]:
    return rows_of(duckdb_connection(base_dir).execute(sql).fetchall())


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, base_dir: str, sql: str, ordered: bool = False) -> None:
    got = spark_rows(spark_df)
    want = duck_rows(base_dir, sql)
    want_cols = duckdb_columns(base_dir, sql)
    assert list(spark_df.columns) == want_cols
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    assert len(got) == len(want), f"{len(got)} rows from Spark, {len(want)} from SQL"
    for i, (a, b) in enumerate(zip(got, want)):
        assert a == b, f"row {i}: spark {a} != sql {b}"
