"""Comparison helpers: Spark results against DuckDB over the same parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

TABLES = ("car_passes", "camera_log", "order_events", "login_events", "text_lines",
          "timed_lines", "score_lines", "city_files", "city_feed")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_duck(con, sql: str) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str, large: int = 300_000):
    """Order-insensitive multiset comparison of a Spark result with DuckDB's rows.

    Results above ``large`` rows are written to parquet and compared inside DuckDB
    with ``EXCEPT ALL`` in both directions instead of being collected.
    """
    n = df.count()
    if n > large:
        import tempfile

        path = os.path.join(tempfile.mkdtemp(prefix="eventflow-cmp-"), "result")
        df.write.parquet(path)
        got = f"SELECT * FROM read_parquet('{path}/*.parquet')"
        want = f"SELECT * FROM ({sql})"
        extra = con.execute(f"SELECT count(*) FROM ({got} EXCEPT ALL {want})").fetchone()[0]
        missing = con.execute(f"SELECT count(*) FROM ({want} EXCEPT ALL {got})").fetchone()[0]
        assert extra == 0 and missing == 0, f"rows differ: {extra} extra, {missing} missing"
        return
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} vs duckdb {sum(want.values())}; "
            f"only in spark {extra}; only in duckdb {missing}")


def write_table(base_dir: str, name: str, rows: list[dict], schema) -> str:
    """Write ``rows`` as ``<base_dir>/<name>.parquet`` with a pyarrow schema."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    os.makedirs(base_dir, exist_ok=True)
    table = pa.Table.from_pylist(rows, schema=schema)
    path = os.path.join(base_dir, f"{name}.parquet")
    pq.write_table(table, path)
    return path


def text_lines_schema():
    import pyarrow as pa
    return pa.schema([("line_no", pa.int64()), ("line", pa.string())])


def timed_lines_schema():
    import pyarrow as pa
    return pa.schema([("line_seq", pa.int64()), ("arrival_ts", pa.timestamp("us", tz="UTC")),
                      ("line", pa.string())])


def car_passes_schema():
    import pyarrow as pa
    return pa.schema([("pass_seq", pa.int64()), ("monitor_id", pa.string()),
                      ("car_id", pa.string()), ("event_time", pa.string()),
                      ("speed", pa.int64()), ("city_id", pa.string()),
                      ("arrival_ts", pa.timestamp("us", tz="UTC"))])


def order_events_schema():
    import pyarrow as pa
    return pa.schema([("event_seq", pa.int64()), ("oid", pa.int64()),
                      ("event_type", pa.string()), ("event_ms", pa.int64())])


def login_events_schema():
    import pyarrow as pa
    return pa.schema([("event_seq", pa.int64()), ("user_name", pa.string()),
                      ("event_ms", pa.int64()), ("event_type", pa.string())])
