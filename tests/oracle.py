"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["plant_records", "plant_list", "table_rows", "stat_pages", "csv_exports", "demand_readings"]


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck_rows(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same(spark_df, root: str, sql: str, abs_tol: float = 1e-6):
    """Rows of the Spark result equal the DuckDB rows, in any order; doubles
    compared with a small tolerance."""
    names, expected = duck_rows(root, sql)
    got_names = spark_df.columns
    assert [n.lower() for n in got_names] == [n.lower() for n in names], (got_names, names)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), f"{len(got)} rows, expected {len(exp)}"
    # Match on the non-float columns first, then compare floats with tolerance.
    def exact_part(r):
        return tuple(v for v in r if not isinstance(v, float))
    got_s = sorted(got, key=lambda r: _key(exact_part(r)))
    exp_s = sorted(exp, key=lambda r: _key(exact_part(r)))
    bad = [(g, e) for g, e in zip(got_s, exp_s) if not _close(g, e, abs_=abs_tol)]
    assert not bad, f"{len(bad)} differing rows, first: {bad[:3]}"
