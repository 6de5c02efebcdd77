"""Comparison helpers: Spark results against SQL run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import types as T


def duck_views(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table under ``root``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row: tuple):
    parts = []
    for v in row:
        if v is None:
            parts.append((0, ""))
        elif isinstance(v, float):
            parts.append((1, f"{v:.6g}"))
        else:
            parts.append((1, repr(v)))
    return parts


def _equal(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, decimal.Decimal)) or isinstance(b, (float, decimal.Decimal)):
        if isinstance(a, decimal.Decimal) and isinstance(b, decimal.Decimal):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_equal(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_same_rows(df, con, sql: str, rel: float = 1e-9, abs_tol: float = 1e-9, ordered: bool = False):
    """Assert that a Spark DataFrame and a DuckDB query return the same rows.

    Rows are compared as multisets (or in order with ``ordered``); doubles
    within a relative tolerance.
    """
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    assert len(s_rows) == len(d_rows), f"row counts differ: spark {len(s_rows)} vs sql {len(d_rows)}"
    if not ordered:
        s_rows = sorted(s_rows, key=_sort_key)
        d_rows = sorted(d_rows, key=_sort_key)
    for i, (a, b) in enumerate(zip(s_rows, d_rows)):
        assert _equal(a, b, rel, abs_tol), f"row {i} differs:\n spark {a}\n sql   {b}"
    return s_rows


def arrow_schema(schema: T.StructType) -> pa.Schema:
    """The Arrow schema matching a Spark schema, for writing landed test files."""

    def conv(t):
        if isinstance(t, T.StringType):
            return pa.string()
        if isinstance(t, T.TimestampType):
            return pa.timestamp("us", tz="UTC")
        if isinstance(t, T.DoubleType):
            return pa.float64()
        if isinstance(t, T.IntegerType):
            return pa.int32()
        if isinstance(t, T.LongType):
            return pa.int64()
        if isinstance(t, T.BooleanType):
            return pa.bool_()
        if isinstance(t, T.DateType):
            return pa.date32()
        if isinstance(t, T.ArrayType):
            return pa.list_(conv(t.elementType))
        raise TypeError(t)

    return pa.schema([pa.field(f.name, conv(f.dataType)) for f in schema.fields])
