"""Small tables built by the tests, written as Parquet data folders."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

LOG_COLUMNS = ["source", "line_no", "ts_text", "level", "device_code", "app", "message", "check_code"]
LOG_SCHEMA = pa.schema([
    ("source", pa.string()), ("line_no", pa.int64()), ("ts_text", pa.string()), ("level", pa.string()),
    ("device_code", pa.string()), ("app", pa.string()), ("message", pa.string()), ("check_code", pa.string()),
])


def write_table(folder: str, name: str, rows: list, schema: pa.Schema) -> str:
    os.makedirs(folder, exist_ok=True)
    cols = {f.name: [r[i] for r in rows] for i, f in enumerate(schema)}
    pq.write_table(pa.table(cols, schema=schema), os.path.join(folder, f"{name}.parquet"))
    return folder


def write_log(folder: str, rows: list) -> str:
    return write_table(folder, "log_lines", rows, LOG_SCHEMA)


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(df) -> list:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=_key)


def duck_rows(data_dir: str, sql: str) -> list:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("log_lines", "zone_rows", "log_archives", "listing_pages"):
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=_key)
