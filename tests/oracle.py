"""Compare a report's rows with an independent SQL statement run by DuckDB over the same files."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from encore.sources.schemas import TABLE_SCHEMAS


def run_sql(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in TABLE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, int(v))
    if isinstance(v, (int, Decimal)):
        return (2, Decimal(v).normalize())
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (2, Decimal(repr(round(v, 6))).normalize())
    if isinstance(v, (dt.datetime, dt.date)):
        return (4, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x) for x in v))
    return (6, str(v))


def normalise(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in row) for row in rows]


def assert_same(df, sql: str, folder: str, ordered: bool = False) -> None:
    cols, expected = run_sql(sql, folder)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    got = normalise(tuple(r) for r in df.collect())
    want = normalise(expected)
    if not ordered:
        got, want = sorted(got, key=repr), sorted(want, key=repr)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for i, (a, b) in enumerate(zip(got, want)):
        assert a == b, f"row {i}: {a} != {b}"
