"""Compare a Spark result with a DuckDB reference statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("producers", "train_samples", "holdout_samples", "raw_lines", "arrivals", "past_scores", "deployments", "model_metrics")


# Spark column types and the DuckDB types the statements must produce for them.
SPARK_TO_DUCKDB = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE",
    "string": "VARCHAR",
    "date": "DATE",
    "timestamp": "TIMESTAMP WITH TIME ZONE",
    "boolean": "BOOLEAN",
    "array<double>": "DOUBLE[]",
}


def duckdb_types(tables_dir: str, sql: str) -> list[str]:
    return [str(t) for t in _connect(tables_dir).sql(sql).types]


def _connect(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    rel = _connect(tables_dir).sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, bool)):
        return float(v)
    return v


def _key(row):
    return tuple((x is None, repr(type(x)) if x is None else "", x if x is not None else 0) for x in row)


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def _round_row(row, digits=9):
    out = []
    for x in row:
        if isinstance(x, float):
            out.append(round(x, digits))
        elif isinstance(x, tuple):
            out.append(tuple(round(y, digits) if isinstance(y, float) else y for y in x))
        else:
            out.append(x)
    return tuple(out)


def assert_same(df, tables_dir: str, sql: str, tol: float = 1e-9) -> None:
    """The DataFrame holds the same rows (any order) and column names as the statement."""
    spark_cols = df.columns
    spark_rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    cols, rows = duckdb_rows(tables_dir, sql)
    rows = [tuple(_norm(v) for v in r) for r in rows]
    assert [c.lower() for c in spark_cols] == [c.lower() for c in cols], (spark_cols, cols)
    spark_types = [SPARK_TO_DUCKDB.get(f.dataType.simpleString(), f.dataType.simpleString()) for f in df.schema.fields]
    assert spark_types == duckdb_types(tables_dir, sql), (spark_types, duckdb_types(tables_dir, sql))
    assert len(spark_rows) == len(rows), (len(spark_rows), len(rows))
    a = sorted(spark_rows, key=lambda r: _key(_round_row(r)))
    b = sorted(rows, key=lambda r: _key(_round_row(r)))
    for x, y in zip(a, b):
        assert all(_close(p, q, tol) for p, q in zip(x, y)), (x, y)
