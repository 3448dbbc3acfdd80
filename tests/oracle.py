"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["readers", "books", "book_ratings", "review_log", "joke_ratings",
          "onboarding_ratings"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def run_sql(folder: str, sql: str) -> pd.DataFrame:
    return duck(folder).execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.date() if v == v.normalize() else v.to_pydatetime()
    if v is pd.NaT:
        return None
    return v


def rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].astype(object).itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(a)[:10] == str(b)[:10] if len(str(a)) == 10 or len(str(b)) == 10 else a == b
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-9, ordered: bool = False):
    """Same columns, same multiset of rows (or same order), floats within ``rel``."""
    got_pd = spark_df.toPandas()
    columns = list(spark_df.columns)
    assert columns == list(expected.columns), (columns, list(expected.columns))
    got = rows(got_pd, columns)
    want = rows(expected, columns)
    assert len(got) == len(want), (len(got), len(want))
    if not ordered:
        got = sorted(got, key=_key)
        want = sorted(want, key=_key)
    for g, w in zip(got, want):
        assert all(_close(a, b, rel) for a, b in zip(g, w)), (g, w)


def assert_matches_sql(spark_df, folder: str, sql: str, rel: float = 1e-9,
                       ordered: bool = False):
    assert_same(spark_df, run_sql(folder, sql), rel=rel, ordered=ordered)
