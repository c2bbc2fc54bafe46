"""Run reference SQL in DuckDB over the raw tables, registered as views by name."""

import datetime as dt
import decimal
import os

import duckdb

from edgeloom.sources.tables import TABLES


def duck_rows(sql: str, data_dir: str, cols=None):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    idx = [names.index(c) for c in cols] if cols else range(len(names))
    return sorted((tuple(_norm(r[i]) for i in idx) for r in rows),
                  key=lambda t: tuple((x is None, x) for x in t))


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def spark_rows(df, cols=None):
    cols = cols or df.columns
    return sorted((tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()),
                  key=lambda t: tuple((x is None, x) for x in t))
