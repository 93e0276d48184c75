"""Text cleaning, fuel tags, hydro classes, costs and labels."""

import pytest
from pyspark.sql import functions as F

from voltframe.functions.text import null_tokens_to_null, strip_space, thousands, title_words
from voltframe.operators import merit


def _one(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_strip_space(spark):
    values = [" a ", " b\t\n", "c d", "", "   ", None, "　e ", "\x1cf\x1f"]
    assert _one(spark, values, strip_space) == [v.strip() if v is not None else None for v in values]


def test_null_tokens(spark):
    values = ["NA", "na", "None", "none", "", " ", "nan", "x"]
    assert _one(spark, values, null_tokens_to_null) == [None, "na", None, "none", None, " ", None, "x"]


def test_title_words(spark):
    values = ["hydro;solar", "gas; oil", "", "run-of-river hydro", "ÉNERGIE bio", "3gw"]
    assert _one(spark, values, title_words) == [v.title() for v in values]


def test_thousands(spark):
    assert _one(spark, [1234.5, 1235.5, 0.4, 5678.0, 1e6], thousands, "double") == [
        "1,234", "1,236", "0", "5,678", "1,000,000"]


# Source, Method -> Block, cost, kept in the curve.
BLOCK_CASES = [
    ("Hydro; solar", "Run-of-the-River", "run_of_river", 10, True),
    ("hydro", "water-storage;water-pumped-storage", "reservoir", 35, True),
    ("hydro", "water-pumped-storage", "pumped_storage", 45, True),
    ("hydro", "barrage;run-of-the-river", "unknown_hydro", 25, True),
    ("hydro", None, "unknown_hydro", 25, True),
    ("solar;hydro", "water-storage", "solar", 0, True),
    ("coal", "x", "coal", 50, True),
    (";gas", "x", "", 50, True),
    ("battery", "x", "battery", 50, False),
    (None, "x", None, 50, False),
    ("nan", "x", None, 50, False),
    ("reservoir", None, "reservoir", 50, True),
    (" NUCLEAR ", None, "nuclear", 30, True),
    ("gas", None, "gas", 90, True),
    ("combustion", None, "combustion", 150, True),
]


def test_blocks_and_costs(spark):
    rows = [(i, s, m, "1") for i, (s, m, *_rest) in enumerate(BLOCK_CASES)]
    df = spark.createDataFrame(rows, "plant_id long, Source string, Method string, Output_MW string")
    got = merit.priced_plants(df).orderBy("plant_id").select("Block", "MarginalCost").collect()
    assert [(r.Block, r.MarginalCost) for r in got] == [(c[2], c[3]) for c in BLOCK_CASES]
    curve = merit.merit_order(merit.priced_plants(df)).collect()
    kept = {r.Source for r in curve}
    assert "battery" not in kept and None not in kept
    assert {"run-of-river hydro", "reservoir hydro", "pumped-storage hydro", "hydro (unspecified)"} <= kept


def test_block_without_capacity_stays_at_zero(spark):
    df = spark.createDataFrame([(1, "wind", None, None), (2, "solar", None, "5")],
                               "plant_id long, Source string, Method string, Output_MW string")
    curve = {r.Source: r for r in merit.merit_order(merit.priced_plants(df)).collect()}
    assert curve["wind"].Output_MW == 0.0
    assert curve["wind"].CumCapacity == pytest.approx(5.0)
    assert curve["solar"].Rank == 1 and curve["wind"].Rank == 2


def test_first_plant_fixes_block_cost(spark):
    rows = [(2, "hydro", "water-storage", "1"), (1, "reservoir", None, "2")]
    df = spark.createDataFrame(rows, "plant_id long, Source string, Method string, Output_MW string")
    blocks = merit.aggregate_blocks(merit.priced_plants(df)).collect()
    assert [(b.Block, b.MarginalCost, b.Plants) for b in blocks] == [("reservoir", 50, 2)]
