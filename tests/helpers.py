"""Comparison helpers: Spark results against DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["screenings", "upload_files", "upload_lines", "age_bands"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
        return (2, round(float(v), 6))
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (2, round(v, 6))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (4, v.isoformat())
    if isinstance(v, dt.date):
        return (5, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (6, tuple(_norm(x) for x in v))
    return (7, str(v))


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, sql: str, base: str) -> None:
    """Spark result equals the DuckDB statement's result as a multiset of rows, same columns."""
    cols, expected = duckdb_rows(sql, base)
    assert list(spark_df.columns) == cols, (spark_df.columns, cols)
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(expected)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        diff = [(g, w) for g, w in zip(got, want) if g != w][:5]
        raise AssertionError(f"rows differ; first differences: {diff}")
