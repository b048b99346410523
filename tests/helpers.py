"""Comparison helpers for the tests."""

from __future__ import annotations

import datetime as dt
import decimal

import duckdb


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def canonical(rows, drop=()):
    """Rows as sorted tuples of normalised values, dropping the named columns."""
    out = []
    for r in rows:
        d = r.asDict() if hasattr(r, "asDict") else r
        if isinstance(d, dict):
            out.append(tuple(_norm(v) for k, v in d.items() if k not in drop))
        else:
            out.append(tuple(_norm(v) for v in d))
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("products", "order_records", "order_messages", "csv_lines", "order_loads", "price_history"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def sql_rows(con, sql: str, drop=()):
    rel = con.sql(sql)
    cols = rel.columns
    return canonical([dict(zip(cols, r)) for r in rel.fetchall()], drop)


def write_tables(spark, folder: str, **frames) -> str:
    """Write small DataFrames as ``<name>.parquet`` tables of a data folder."""
    for name, df in frames.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
