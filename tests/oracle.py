"""Runs reference SQL in DuckDB over the Parquet tables and compares rows with Spark."""

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("paises", "centros", "campanias_paises", "usuarios", "empresarios", "campania_eos",
          "detalle_contactos", "carga_campania", "correcciones_correo", "registro_llamadas",
          "webhook_eventos")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def rows_of_sql(folder: str, sql: str):
    con = duck(folder)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, [tuple(_norm(x) for x in r) for r in res.fetchall()]


def rows_of_df(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same_rows(df, folder: str, sql: str):
    cols, expected = rows_of_sql(folder, sql)
    got = rows_of_df(df)
    assert list(df.columns) == cols, (df.columns, cols)
    ce, cg = Counter(expected), Counter(got)
    missing = ce - cg
    extra = cg - ce
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)} expected; "
        f"missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}")
