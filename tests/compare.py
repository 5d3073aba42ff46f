"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

from yearpanel.sources.tables import table_path

PANEL_TABLES = ("economies", "indicator_catalog", "api_responses", "stored_indicators", "stored_latest",
                "stored_yoy", "stored_summary")


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in PANEL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(base, t)}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v == v else "NaN")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()]


def assert_same(spark_rows, duck_rows, ordered=False, columns=None):
    assert len(spark_rows) == len(duck_rows), f"row count {len(spark_rows)} != {len(duck_rows)}"
    a = spark_rows if ordered else sorted(spark_rows, key=_key)
    b = duck_rows if ordered else sorted(duck_rows, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y), f"width {len(x)} != {len(y)}"
        for j, (u, v) in enumerate(zip(x, y)):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=1e-7, abs_tol=1e-9), f"row {i} col {j}: {x} vs {y}"
            else:
                assert u == v, f"row {i} col {(columns or [])[j:j+1]}: {x} vs {y}"
