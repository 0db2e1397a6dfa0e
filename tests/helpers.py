import datetime as dt
import decimal
import math
import os

import duckdb


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime) and v.tzinfo:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return v
    return v


def canon(rows):
    """Rows as an order-insensitive, comparable list."""
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


def duck(folder: str):
    """A DuckDB connection with every table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-len('.parquet')]} AS SELECT * FROM '{folder}/{f}'")
    return con


def run_sql(con, sql: str):
    res = con.execute(sql)
    return [d[0] for d in res.description], res.fetchall()
