"""Compare a Spark result with rows from another engine, as multisets."""

from __future__ import annotations

import datetime as _dt
import decimal
import math
from collections import Counter

from pyspark.sql import DataFrame

TABLES = (
    "branch", "employees", "books", "members", "issued_status", "return_status", "fines",
    "checkout_requests", "member_updates", "book_arrivals", "loan_cancellations", "loan_uploads", "archive_loans",
)


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, _dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, int) and not isinstance(v, bool):
        return float(v) if places is not None else v
    return v


def normalise(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def duckdb_rows(sql: str, data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff(df: DataFrame, sql: str, data_dir: str, places: int = 6) -> str | None:
    """None when the DataFrame and the SQL give the same rows, else a short report."""
    cols, expected = duckdb_rows(sql, data_dir)
    got = [tuple(r) for r in df.collect()]
    if list(df.columns) != cols:
        return f"columns differ: {df.columns} vs {cols}"
    a, b = normalise(got, places), normalise(expected, places)
    if a == b:
        return None
    only_got = list((a - b).elements())[:5]
    only_exp = list((b - a).elements())[:5]
    return f"{len(got)} vs {len(expected)} rows; only in result: {only_got}; only expected: {only_exp}"
