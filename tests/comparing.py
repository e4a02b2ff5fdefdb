"""Row-by-row comparison of a Spark result with a DuckDB reference."""

import datetime
import math
import os

import duckdb

TABLES = ("card_txns", "export_lines", "lookup_requests")


def duckdb_rows(data_dir, sql):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v + 1e-9, 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, data_dir, sql, ordered=False):
    s_cols = spark_df.columns
    d_cols, d_rows = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in s_cols] == [c.lower() for c in d_cols], (s_cols, d_cols)
    s_rows = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    d_rows = [tuple(_norm(v) for v in r) for r in d_rows]
    if not ordered:
        s_rows = sorted(s_rows, key=_key)
        d_rows = sorted(d_rows, key=_key)
    assert len(s_rows) == len(d_rows), (len(s_rows), len(d_rows))
    bad = [(a, b) for a, b in zip(s_rows, d_rows) if a != b]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
