"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import math
import os

import duckdb
from pyspark.sql import DataFrame, Row


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def duck_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def spark_rows(df: DataFrame, cols: list[str]) -> list[tuple]:
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def assert_same(df: DataFrame, sql: str, folder: str) -> int:
    """Assert equal multisets of rows; returns the row count."""
    cols, expected = duck_rows(sql, folder)
    assert sorted(df.columns) == sorted(cols), (df.columns, cols)
    got = spark_rows(df, cols)
    key = repr
    exp_sorted, got_sorted = sorted(expected, key=key), sorted(got, key=key)
    if exp_sorted != got_sorted:
        missing = [r for r in exp_sorted if r not in set(got_sorted)][:5]
        extra = [r for r in got_sorted if r not in set(exp_sorted)][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; missing {missing}; extra {extra}"
        )
    return len(got)
