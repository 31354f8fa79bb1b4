"""Comparison of a Spark result with a DuckDB statement over the same Parquet tables."""

import datetime as dt
import decimal
import math

import duckdb

RAW_TABLES = ("demolition_permits", "crime_incidents", "blight_violations", "service_requests",
              "customer", "lineitem", "orders", "events")


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, f"{round(v, 6):.6f}")
    return (3, str(v))


def _same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, tables_dir: str, sql: str, check_names: bool = True):
    cols, drows = duck_rows(tables_dir, sql)
    srows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    drows = [tuple(_norm(v) for v in r) for r in drows]
    if check_names:
        assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols]
    assert len(srows) == len(drows), f"{len(srows)} rows from Spark, {len(drows)} from DuckDB"
    srows.sort(key=lambda r: tuple(_key(v) for v in r))
    drows.sort(key=lambda r: tuple(_key(v) for v in r))
    for s, d in zip(srows, drows):
        assert all(_same(a, b) for a, b in zip(s, d)), f"row differs:\n spark {s}\n duckdb {d}"
