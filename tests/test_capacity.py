"""Capacity text readings, checked against worked cases, the DuckDB
statement of the same rule and an independent Python reading."""

import re

import duckdb
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from voltframe.functions.capacity import megawatts, megawatts_sql, plain_number, plain_number_sql, unit_class

CASES = [
    ("1,220 MW", 1220.0), ("21.00 MW", 21.0), ("1,234.56 MW", 1234.56), ("500 kW", 0.5),
    ("1.5 GW", 1500.0), ("1220", 1220.0), ("5. MW", 5.0), ("0 MW", 0.0), ("750 W", 0.00075),
    ("500 kWp", 0.5), ("3 GWh", 3000.0), ("1.220 MW", 1220.0), ("0.125 MW", 125.0),
    (".500 MW", 500.0), ("1,234.567 MW", 1234567.0), ("1,5 MW", 15.0), ("1.234,56 MW", 1.23456),
    ("1'220 MW", 1.0), ("1 220 MW", 1.0), ("-5 MW", 5.0), ("10-20 MW", 10.0), ("1e3 MW", 1.0),
    ("2 TW", 0.000002), ("12 (unknown)", 0.000012), ("5 MW (500 kW aux)", 0.005),
    ("ca. 5 MW", None), ("1.234.567 W", None), ("yes", None), (",", None), (".", None),
    ("-", None), ("—", None), ("", None), (None, None), ("５ MW", None),
    ("13.8 mw", 13.8), ("4779 kWp", 4.779), ("1 000 MW", 1.0), ("n/a", None),
]


def plain_reading(text):
    """The listing format's rule, written independently in plain Python."""
    if text is None:
        return None
    run = re.search(r"[0-9.,]+", text, flags=re.ASCII)
    if not run:
        return None
    digits = run.group(0).replace(",", "")
    if digits.count(".") == 1 and len(digits) - digits.index(".") - 1 == 3:
        digits = digits.replace(".", "")
    if not re.fullmatch(r"[0-9]+\.?[0-9]*|\.[0-9]+", digits):
        return None
    value = float(digits)
    lower = text.lower()
    if "kw" in lower:
        return value / 1000
    if "gw" in lower:
        return value * 1000
    if "w" in lower and "mw" not in lower:
        return value / 1000000
    return value


def _spark_values(spark, texts, expr):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[1] for r in df.select("i", expr(F.col("t"))).orderBy("i").collect()]


def test_worked_cases(spark):
    got = _spark_values(spark, [c[0] for c in CASES], megawatts)
    for (text, want), value in zip(CASES, got):
        assert value == pytest.approx(want) if want is not None else value is None, text


def test_duckdb_statement_agrees(spark):
    con = duckdb.connect()
    con.execute("CREATE TABLE t (i INT, t VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", [(i, c[0]) for i, c in enumerate(CASES)])
    duck = [r[0] for r in con.execute(f"SELECT {megawatts_sql('t')} FROM t ORDER BY i").fetchall()]
    assert duck == _spark_values(spark, [c[0] for c in CASES], megawatts)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet="0123456789.,' -kKwWmMgGhHpP —５ca()", max_size=14),
                min_size=1, max_size=30))
def test_matches_independent_reading(spark, texts):
    got = _spark_values(spark, texts, megawatts)
    for text, value in zip(texts, got):
        want = plain_reading(text)
        assert (value is None and want is None) or value == pytest.approx(want), text


PLAIN = [(" 12.5 ", 12.5), ("1.2e3", 1200.0), (".5", 0.5), ("-3", -3.0), ("0", 0.0), ("+4.", 4.0),
         ("", None), (None, None), ("NaN", None), ("n/a", None), ("-", None), ("1,200.5", None),
         ("12,5", None), ("5 MW", None), ("1e999", None), ("inf", None), (" 7\t", 7.0)]


def test_plain_numbers(spark):
    got = _spark_values(spark, [c[0] for c in PLAIN], plain_number)
    assert got == [c[1] for c in PLAIN]
    con = duckdb.connect()
    con.execute("CREATE TABLE t (i INT, t VARCHAR)")
    con.executemany("INSERT INTO t VALUES (?, ?)", [(i, c[0]) for i, c in enumerate(PLAIN)])
    assert [r[0] for r in con.execute(f"SELECT {plain_number_sql('t')} FROM t ORDER BY i").fetchall()] == got


def test_unit_classes(spark):
    texts = ["5 kW", "5 GW", "5 W", "5 MW", "5", "junk"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = [r[0] for r in df.select(unit_class("t", megawatts("t"))).collect()]
    assert got == ["kw", "gw", "w", "mw", "none", "unparsed"]
