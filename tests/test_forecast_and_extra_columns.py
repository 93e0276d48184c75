"""Forecast quality on known hours, and column types against plain-Python rules."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from voltframe.operators import demand as demand_ops, extra_columns
from voltframe.plans import dispatch

HOUR = dt.timedelta(hours=1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_beats_the_week_before(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    known = {(r.area, r.hour_at): r.Demand_MW for r in dispatch._demand(spark, root).collect()}
    rows = dispatch.price_forecast(spark, root).collect()
    assert len({(r.area, r.hour_at) for r in rows}) == len(rows)
    last = {a: max(h for b, h in known if b == a) for a, _ in known}
    assert sum(not r.Test for r in rows) == 168 * len(last)
    assert all(r.Test == (r.hour_at <= last[r.area]) for r in rows)
    compared = [(r.Forecast_MW, known[r.area, r.hour_at], known[r.area, r.hour_at - 168 * HOUR]) for r in rows
                if r.Test and (r.area, r.hour_at) in known and (r.area, r.hour_at - 168 * HOUR) in known]
    assert compared and sum(abs(f - k) for f, k, _ in compared) <= 0.85 * sum(abs(b - k) for _, k, b in compared)


def test_forecast_of_little_history_and_blind_test(spark):
    start = dt.datetime(2025, 1, 6)
    one = [("short", start, 5.0)]
    long = [("long", start + i * HOUR, 100.0 + i % 24) for i in range(21 * 24)]
    changed = long[:-168] + [(a, h, 9e6) for a, h, _ in long[-168:]]
    schema = "area string, hour_at timestamp_ntz, Demand_MW double"
    first, second = (demand_ops.demand_forecast(spark.createDataFrame(one + rows, schema)).collect() for rows in (long, changed))
    assert {r.Forecast_MW for r in first if r.area == "short"} == {5.0}
    assert all(r.Forecast_MW == 100 + r.hour_at.hour for r in first if r.area == "long")
    assert sorted(r for r in first if r.Test) == sorted(r for r in second if r.Test)
    assert demand_ops.demand_forecast(spark.createDataFrame([], schema)).count() == 0


def plain_fits(v):
    def day():
        try:
            return re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v) is not None and dt.date.fromisoformat(v) is not None
        except ValueError:
            return False
    return {"long": re.fullmatch(r"[+-]?[0-9]+", v) is not None and -2**63 <= int(v) < 2**63,
            "double": re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", v) is not None,
            "date": day(), "capacity": re.search(r"[0-9][^\n]*(mw|kw|gw)", v.lower()) is not None}


def plain_types(pairs):
    out = {}
    for name in {n for n, _ in pairs}:
        values = [v.strip() for n, v in pairs if n == name and v and v.strip()]
        hits = {k: sum(plain_fits(v)[k] for v in values) for k in ("long", "double", "date", "capacity")}
        best = max(hits, key=hits.get)
        typed = 2 * hits[best] >= len(values)
        out[name] = (None, 0, 0) if not values else (best, len(values), len(values) - hits[best]) if typed else ("string", len(values), 0)
    return out


# Invented columns with values that almost fit a type.
COLUMNS = {"year": ["1990", " 2001 ", "+7", "soon"], "huge": ["1", "99999999999999999999"], "Year": ["1.5", "2", "n/a"], "built": ["2020-02-29", "2021-02-29", "2020-1-1", "2019-12-31"],
           "peak": ["5 MW", "about 3 kW", "x"], "note": ["a", "b", "3"], "empty": [None, " ", ""], "half": ["1", "x"], "odd, name; {1}": ["mw", "1 x\nmw", "2 gw", "2.. mw"]}


def test_types_and_typed_values(spark):
    pairs = [(n, v) for n, vs in COLUMNS.items() for v in vs]
    plants = spark.createDataFrame([(i, {n: v}) for i, (n, v) in enumerate(pairs)] + [(99, {}), (100, None)], "row_idx int, extra map<string,string>")
    values = extra_columns.extra_values(plants, "row_idx")
    types = extra_columns.column_types(values)
    assert {r.Column: (r.Type, r.Values, r.Exceptions) for r in types.collect()} == plain_types(pairs)
    typed = extra_columns.typed_values(values, types).select("Column", "Type", F.schema_of_variant("Value").alias("kind"), F.to_json("Value").alias("json"), "Exception").collect()
    assert len(typed) == sum(v is not None and v.strip() != "" for _, v in pairs)
    assert {(r.json, r.kind) for r in typed if r.Column == "year" and not r.Exception} == {("1990", "BIGINT"), ("2001", "BIGINT"), ("7", "BIGINT")}
    assert {(r.json, r.kind, r.Exception) for r in typed if r.Column == "built"} >= {('"2020-02-29"', "DATE", None), (None, None, "2021-02-29")}
    assert sorted(float(r.json) for r in typed if r.Column == "peak" and not r.Exception) == [0.003, 5.0]
