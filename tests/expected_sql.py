"""Compare a Spark result with the rows a DuckDB statement of the expected result gives over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = [
    "case_reports",
    "case_feed_lines",
    "vaccination_reports",
    "district_register",
    "listing_pages",
    "refresh_runs",
    "vaccination_residences",
    "pages",
]


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) if abs(v) < 1e6 else float(f"{v:.{digits + 6}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalise(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def assert_same_rows(spark_df, source_dir: str, sql: str, digits: int = 9) -> None:
    cols, expected = duckdb_rows(source_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    actual = [tuple(r) for r in spark_df.collect()]
    a, e = normalise(actual, digits), normalise(expected, digits)
    missing, extra = e - a, a - e
    assert not missing and not extra, (
        f"{len(actual)} vs {len(expected)} rows; missing {list(missing.items())[:5]}; extra {list(extra.items())[:5]}"
    )
