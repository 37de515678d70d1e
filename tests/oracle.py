"""Compare a Spark result with a DuckDB statement as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    from duckdb.sqltypes import INTEGER, VARCHAR

    from tests.spark_hash import spark_hash
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.create_function("spark_hash", lambda s: spark_hash(s), [VARCHAR], INTEGER, null_handling="special")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float)):
        return round(float(v), 6)
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql: str) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def _key(row: tuple) -> tuple:
    return tuple((0, round(v, 3)) if isinstance(v, float) else (1, repr(v)) for v in row)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-5)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _same_within_float_noise(got: Counter, want: Counter) -> bool:
    """Equal multisets once float columns may differ by summation-order noise."""
    left = sorted(got.elements(), key=_key)
    right = sorted(want.elements(), key=_key)
    return len(left) == len(right) and all(_close(a, b) for a, b in zip(left, right))


def assert_same(spark_df, con, sql: str, show: int = 5) -> None:
    got, want = rows_of(spark_df), duck_rows(con, sql)
    if got != want and not _same_within_float_noise(got, want):
        extra = list((got - want).items())[:show]
        missing = list((want - got).items())[:show]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())}, reference {sum(want.values())}\n"
            f"only in spark: {extra}\nonly in reference: {missing}")
